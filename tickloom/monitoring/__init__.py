"""Serving metrics, latency reports and operations dashboard metrics."""
