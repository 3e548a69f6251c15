"""Input readers and scratch space on shared storage."""
