"""Summaries of price paths generated by an external model."""
