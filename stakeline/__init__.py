"""Stakeline: ingest, reporting, data quality and question answering for live betting events."""

__version__ = "0.1.0"
