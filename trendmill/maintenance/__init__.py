"""Incrementally maintained tables that apply late-arriving data without reprocessing the feed.

Each has ``load(readings)``, which runs the initial load from the typed feed, and ``update(updates,
label)``, which applies a batch of raw ``FEED_UPDATE_SCHEMA`` rows and is idempotent per label.
"""
