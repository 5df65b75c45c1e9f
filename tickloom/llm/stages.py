"""Pipeline stages that wrap the corpus operators. Each takes a session, the upstream documents and the data directory.

Filtering stages preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tickloom.llm import language, packing
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.queries import SEQUENCE_EOS_ID
from tickloom.llm.tokenizing import get_tokenizer_path
from tickloom.sources.inputs import read_table

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit language profiles from `lang`, then drop rows whose text is null, has no letters or matches no profile.

    A null `lang` alone does not drop a row. If no row has a `lang`, every text containing a letter is kept.
    """
    profiles = language.fit_profiles(docs)
    if not profiles.grams:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = language.detect_language(
        docs.select(struct("*").alias("row"), "text"), profiles
    )
    return scored.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Update `n_chars` and drop documents left blank.

    Rows with null or empty text, or a null `doc_id`, pass through unchanged.
    """
    deduplicated = remove_repeated_lines(
        docs.select(struct(docs.drop("text")["*"]).alias("rest"), "doc_id", "text")
    )
    remaining = deduplicated.filter(
        (col("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return remaining.select(
        *[
            updated_cols.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest `doc_id`. Rows with a null `doc_id` are dropped."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `data_dir`. Null text never matches."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and chunk each row, then pack the chunks into training sequences. Null text yields only the EOS token."""
    chunks = packing.tokenize_and_split(docs, get_tokenizer_path(), SEQUENCE_EOS_ID)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))
