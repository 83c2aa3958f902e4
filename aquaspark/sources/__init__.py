"""Readers and writers: raw exports, configuration tables, summary logs and partitioned tables."""
