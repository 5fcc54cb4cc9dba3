"""Dashboard panels and reports by community, author, word and model."""
