"""Default settings that must be consistent across jobs. Each can be overridden by a job argument."""

from datetime import timedelta

# A symbol's features are computed at most once per interval.
EMIT_INTERVAL = timedelta(seconds=0.5)
# Allowed lateness for streaming jobs, measured from a tick's trade time to its arrival.
ALLOWED_DELAY = timedelta(minutes=10)
# Online store entries older than this are no longer served.
ONLINE_TTL = timedelta(seconds=120)
# The registered model that serves prediction requests.
MODEL_NAME = "price_direction"
# Seed for all pseudo-random operations: splits, sampling, boosting and traffic routing.
SEED = 42
