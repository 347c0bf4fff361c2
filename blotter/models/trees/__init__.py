"""Histogram-based tree models trained on binned features."""
