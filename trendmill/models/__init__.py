"""Models trained on the feed. Predictive models are evaluated on its last 90 days."""
