"""Data tests, the post-run quality gate, and their result history."""
