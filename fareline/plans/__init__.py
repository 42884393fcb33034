"""End-to-end plans: the training, scoring and explanation jobs, and one entry per query."""
