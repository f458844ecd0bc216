"""Readers and writers. Every reader returns the column names and types defined in `sources.schemas`."""
