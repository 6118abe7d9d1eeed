"""Queries over supplied random draw matrices and wide-format price sheets."""
