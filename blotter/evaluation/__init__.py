"""Classifier evaluation metrics, computed from scored rows."""
