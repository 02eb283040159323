"""Readers and writers: stored tables, text files, replayed streams, CSV outputs."""
