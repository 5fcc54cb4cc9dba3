"""Row-level column expressions for text, timestamps, scores and parsing."""
