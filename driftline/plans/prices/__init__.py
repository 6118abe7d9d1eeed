"""Price histories, returns and their statistics."""
