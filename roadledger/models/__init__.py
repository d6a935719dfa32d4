"""Models trained on accident reports."""
