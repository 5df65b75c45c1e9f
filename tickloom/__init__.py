"""Apache Spark pipelines that turn market ticks into features, models, predictions and drift reports."""

__version__ = "0.1.0"
