"""Incrementally maintained token totals by source, language and tokenizer version.

A delta is a document's signed counts: positive for an insert, negative for a delete, and one of each
for an update. Totals are additive, so each batch of deltas is aggregated and added to the previous
totals without recounting the corpus.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, grouping, least, length, lit

from tickloom.errors import InputError
from tickloom.llm.tokenizing import with_token_count
from tickloom.sources import files

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_chars")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_chars long"


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Return each row's `doc_id`, `source`, `lang`, `tokenizer` (set to `version`), `n_tokens` and `n_chars`.

    Counts cover the full text, with null treated as empty. Rows are not deduplicated. Other columns are ignored.
    """
    counted = with_token_count(
        docs.select("doc_id", "source", "lang", "text"), tokenizer_path
    )
    n_chars = coalesce(length("text"), lit(0)).cast("long")
    return counted.withColumns({"tokenizer": lit(version), "n_chars": n_chars}).select(
        "doc_id", *KEYS, *MEASURES[1:]
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the counts of inserted documents."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that retract documents' old counts and add their new ones, possibly under different keys."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def add_subtotals(totals: DataFrame) -> DataFrame:
    """Add per-tokenizer subtotals by source, by language and overall. `level` distinguishes them from null keys."""
    levels = lit(["source and language", "source", "language", "all"])
    grouping_sets = [
        [*keys, "tokenizer"] for keys in (["source", "lang"], ["source"], ["lang"], [])
    ]
    level = levels[2 * grouping("source") + grouping("lang")]
    return totals.groupingSets(grouping_sets, *KEYS).agg(
        level.alias("level"), *[F.sum(name).alias(name) for name in MEASURES]
    )


class TokenRollup:
    """Versioned totals stored in a folder, updated by one writer at a time with exactly-once batch semantics.

    Each batch writes new totals to its own folder and takes effect when a numbered commit file pointing
    to them is published. A writer that fails before committing changes nothing, and readers always
    see a consistent snapshot. A null source or language is a valid grouping key.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    @property
    def version(self) -> int:
        """The number of committed batches."""
        return files.count_entries(
            self._spark, files.join_path(self._folder, "commits")
        )

    def totals(self, version: int | None = None) -> DataFrame:
        """Return the totals for each key that has documents, as of `version` (default: latest)."""
        version = self.version if version is None else version
        if version == 0:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            files.join_path(self._folder, self._commit(version)["totals"])
        )

    def apply(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch of deltas and return True, or return False if `batch_id` was already committed.

        Can be passed directly to `foreachBatch`. Raises `InputError` if the batch would leave a key with
        negative totals, or with tokens but no documents.
        """
        marker_path = files.join_path(
            self._folder, "batches", hashlib.sha256(str(batch_id).encode()).hexdigest()
        )
        version = self.version
        if files.exists(self._spark, marker_path):
            # The marker only records the version this batch attempted. The commit file shows which batch wrote it.
            attempted_version = int(files.read_text(self._spark, marker_path) or 0)
            if 0 < attempted_version <= version and self._commit(attempted_version)[
                "batch_id"
            ] == str(batch_id):
                return False
        totals_dir = files.make_unique_path("totals", f"v{version + 1}")
        self._write_totals(
            self.totals(version), deltas, files.join_path(self._folder, totals_dir)
        )
        staged_commit_path = files.join_path(self._folder, totals_dir, "_commit")
        files.write_text(self._spark, marker_path, str(version + 1))
        files.write_text(
            self._spark,
            staged_commit_path,
            json.dumps({"batch_id": str(batch_id), "totals": totals_dir}),
        )
        if not files.publish(
            self._spark, staged_commit_path, self._commit_path(version + 1)
        ):
            raise InputError(
                f"another writer has committed version {version + 1}; apply batch {batch_id} again"
            )
        return True

    def _write_totals(self, previous: DataFrame, deltas: DataFrame, path: str) -> None:
        combined = previous.unionByName(deltas.select(*KEYS, *MEASURES))
        new_totals = combined.groupBy(*KEYS).agg(
            *[F.sum(name).alias(name) for name in MEASURES]
        )
        new_totals.filter(greatest(*map(F.abs, MEASURES)) > 0).write.parquet(path)
        written = self._spark.read.schema(_TOTALS_SCHEMA).parquet(path)
        if invalid_row := written.filter(
            (col("n_docs") == 0) | (least(*MEASURES) < 0)
        ).first():
            raise InputError(
                f"the batch deletes counts that were never added, leaving {invalid_row.asDict()}"
            )

    def _commit_path(self, version: int) -> str:
        return files.join_path(self._folder, "commits", f"{version:012d}.json")

    def _commit(self, version: int) -> dict:
        return json.loads(files.read_text(self._spark, self._commit_path(version)))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measures = {
        "n_docs": lit(1),
        **{name: coalesce(name, lit(0)) for name in MEASURES[1:]},
    }
    return counts.select(
        *KEYS,
        *[(sign * value).cast("long").alias(name) for name, value in measures.items()],
    )
