"""Correlation risk across symbols."""
