"""Persistent tables that jobs write in batches and can resume after an interruption."""
