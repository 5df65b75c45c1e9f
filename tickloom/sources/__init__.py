"""Data sources and sinks: input tables, output tables, topics and scratch space."""
