"""Feature importance for fitted classifiers."""
