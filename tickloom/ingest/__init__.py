"""Parsing of exchange messages and topic records into typed ticks, and data quality reports for the feed."""
