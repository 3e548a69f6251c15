"""Definitions, ranking, JSON serialization and publishing for the eight top-three reports."""
