"""Readers for the project tables and the formats the jobs ingest."""
