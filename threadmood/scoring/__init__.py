"""The three sentiment models and an extension point for custom Python classifiers."""
