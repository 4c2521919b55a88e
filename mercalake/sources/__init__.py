"""Readers and writers: source tables, lake tables, delimited text, JSON archives, JDBC."""
