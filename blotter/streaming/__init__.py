"""Structured Streaming versions of the cleaning, feature, counting, scoring and metric jobs."""
