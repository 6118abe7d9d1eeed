"""Readers and writers: input tables, price files, job lists and result tables."""
