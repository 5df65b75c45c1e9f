"""The feature view definition: the stored features, their entity key and their TTL."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.errors import SchemaError
from tickloom.schemas import require_columns

_SPARK_TYPES = {"FLOAT64": ("double", "float"), "INT64": ("bigint", "int")}


@dataclass(frozen=True)
class Feature:
    """An entry in the feature catalog."""

    name: str
    dtype: str
    storage: str
    is_price: bool = False


@dataclass(frozen=True)
class FeatureView:
    """Typed features that are keyed by symbol, timestamped by `computed_at` and valid for `ttl`."""

    features: tuple[Feature, ...]
    ttl: timedelta

    def validate(self, df: DataFrame) -> None:
        """Raise an error naming any key, timestamp or feature columns that are missing or have the wrong type."""
        allowed_types = {
            "symbol": ("string",),
            "computed_at": ("timestamp",),
            **{feature.name: _SPARK_TYPES[feature.dtype] for feature in self.features},
        }
        require_columns(df, allowed_types)
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} is {actual_types[name]}, not {dtypes[0]}"
            for name, dtypes in allowed_types.items()
            if actual_types[name] not in dtypes
        ]
        if mismatches:
            raise SchemaError(
                f"the input has columns of the wrong type: {'; '.join(mismatches)}"
            )


# The feature catalog: each feature's type and the store it is primarily served from.
TICK_VIEW = FeatureView(
    features=(
        Feature("avg_price_5m", "FLOAT64", "both", is_price=True),
        Feature("momentum_1m", "FLOAT64", "online"),
        Feature("vwap_10m", "FLOAT64", "both", is_price=True),
        Feature("volatility_10m", "FLOAT64", "offline"),
        Feature("trade_count_5m", "INT64", "both"),
        Feature("current_price", "FLOAT64", "online", is_price=True),
    ),
    ttl=timedelta(minutes=5),
)
