"""Batch jobs that take table paths, apply operators and commit the results."""
