"""Pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import stages
from tickloom.session import materialize
from tickloom.sources.inputs import read_repartitioned

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.keep_one_per_group),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
