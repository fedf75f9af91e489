"""Readers and writers: line tables, dump files, saved state and rankings."""
