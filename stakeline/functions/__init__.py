"""Scalar expressions for JSON members, timestamps, text and vectors."""
