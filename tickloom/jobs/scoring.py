"""Batch jobs that score the entire offline store and write the `scores` table in `output`."""

from pyspark.sql import DataFrame

from tickloom.defaults import MODEL_NAME
from tickloom.model import scoring
from tickloom.model.versions import load_production
from tickloom.schemas import SCORE_FIELDS
from tickloom.sources import files
from tickloom.sources.tables import Table

STORED_SCORES_SCHEMA = (
    f"row_id bigint, symbol string, computed_at timestamp, {SCORE_FIELDS}"
)


def score_with_production_model(
    history: DataFrame, versions: DataFrame, output: str, model_name: str = MODEL_NAME
) -> Table:
    """Write the Production model's rounded scores. The table is empty if there is no model to load."""
    model = load_production(versions, model_name)
    return _write_scores(
        scoring.score(history if model else history.limit(0), model), output
    )


def score_with_rule(history: DataFrame, output: str) -> DataFrame:
    """Write the fallback rule's rounded scores and return the unrounded scores."""
    scored_df = scoring.score_by_rule(history)
    return scored_df.select(*_write_scores(scored_df, output).columns)


def _write_scores(scored_df: DataFrame, output: str) -> Table:
    table = Table(
        scored_df.sparkSession, files.join_path(output, "scores"), STORED_SCORES_SCHEMA
    )
    table.replace(scoring.round_scores(scored_df))
    return table
