"""Readers and writers: gauge tables, CSV exports and zipped logger archives."""
