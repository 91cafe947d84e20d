"""Readers and writers: typed tables, delimited text, catalog tables, topics."""
