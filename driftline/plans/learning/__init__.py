"""Models trained on historical returns."""
