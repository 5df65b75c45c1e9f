"""Feature store: feature view definition, online and offline stores, feature retrieval and health checks."""
