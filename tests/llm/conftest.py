"""Shared Spark configuration fixtures for the corpus operator tests."""

import pytest

_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups and ranges span partitions even on small inputs."""
    spark.conf.set(_COALESCE_PARTITIONS_KEY, False)
    yield
    spark.conf.unset(_COALESCE_PARTITIONS_KEY)
