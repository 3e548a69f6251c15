"""Reusable DataFrame-to-DataFrame building blocks, all safe under heavy skew."""
