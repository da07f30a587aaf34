"""Models trained on the posts."""
