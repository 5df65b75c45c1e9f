"""Drift detection for feature and prediction distributions."""
