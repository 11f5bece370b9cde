"""Models trained on historical orders and sessions and evaluated on a later holdout period."""
