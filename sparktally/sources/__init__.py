"""Readers and writers: tables, text lines, key/value text and small-file archives."""
