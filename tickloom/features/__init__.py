"""Definitions and transformations for computing the six sliding-window features from ticks."""
