"""Structured Streaming jobs: ingestion, landing and live tables.

Arbitrarily late rows must be processed, so no job uses a watermark and state is never evicted.
State that grows with the feed is therefore kept in tables on shared storage, where it is not
limited by executor memory and survives executor loss.
"""
