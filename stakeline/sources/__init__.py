"""Readers and writers for tables, message streams, newline-delimited files and documents."""
