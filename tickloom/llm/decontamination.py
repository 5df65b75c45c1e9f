"""Benchmark contamination detection using only built-in Spark functions.

A short item in a long document has a Jaccard similarity near zero, so whole-document signatures
cannot detect it. Set sizes are first balanced on both sides (following Zhu et al., LSH Ensemble, 2016):

* Documents are split into windows of a few shingles, each with its own MinHash signature.
* Items are partitioned by size, in powers of two. A partition's minimum size converts the containment
  threshold into a lower bound on the probability that an item collides with some window under one
  permutation: the item's min-hash shingle must be in the document and hash lowest in its window.

These bounds determine the signature length and the number of matches each partition requires, so that
a contained item is missed with probability at most `miss_probability`, wherever its shingles occur in
the document. Each candidate pair is then verified by computing exact shingle containment.

An item with fewer words than a shingle is treated as one shingle of its own length and matched exactly.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.frames import let, broadcast_if_small, union_all
from tickloom.session import materialize

_MAX_WINDOW = 16
_MAX_BROADCAST_MINIMA = 4_000_000


@dataclass(frozen=True)
class ContainmentParams:
    """Containment settings. A match needs at least `threshold` of an item's distinct `shingle_words`-word shingles."""

    shingle_words: int = 5
    threshold: float = 0.75
    miss_probability: float = 1e-6

    def agreement(self, item_size: int, window: int) -> float:
        """Return the minimum per-permutation collision probability for a contained item of at least `item_size`."""
        return self.threshold * item_size / (item_size + window - 1)

    def permutations(self, item_size: int, window: int) -> int:
        """Return the number of permutations needed to keep the chance of no collision within `miss_probability`."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log(1 - self.agreement(item_size, window))
        )

    def required_votes(self, item_size: int, window: int, num_perm: int) -> int:
        """Return how many MinHash matches to require while keeping false negatives within `miss_probability`."""
        p_match = self.agreement(item_size, window)
        binomial_pmf = (
            math.comb(num_perm, n) * p_match**n * (1 - p_match) ** (num_perm - n)
            for n in range(num_perm)
        )
        return max(
            1, sum(cdf <= self.miss_probability for cdf in accumulate(binomial_pmf))
        )


def find_contamination(
    docs: DataFrame, items: DataFrame, params: ContainmentParams = ContainmentParams()
) -> DataFrame:
    """Return one row per match: `doc_id`, `item_id` and `containment`, the fraction of the item's shingles found.

    `items` has `item_id` and `text`. Words are case-insensitive alphanumeric sequences. An item with
    fewer words than a shingle is fully contained in any document that has all its words consecutively.
    Rows with a null id, null text or no words never match. If several rows share an id, the highest
    containment is used. Other columns are ignored.
    """
    width = params.shingle_words
    texts = docs.select("doc_id", "text").filter(isnotnull("doc_id"))
    items = items.filter(isnotnull("item_id")).select("item_id", "text").distinct()
    items = materialize(items.withColumn("shingles", _shingles(width)))
    exact_matches = _match_short_items(texts, items, width)
    items = items.filter(F.size("shingles") > 0)
    candidates = materialize(_find_candidate_pairs(texts, items, params))
    candidate_doc_ids = materialize(candidates.select("doc_id").distinct())
    pairs = texts.join(broadcast_if_small(candidate_doc_ids), "doc_id", "semi").join(
        candidates, "doc_id"
    )
    containment = F.size(array_intersect(_shingles(width), "shingles")) / F.size(
        "shingles"
    )
    scores = pairs.join(items.drop("text"), "item_id").select(
        "doc_id", "item_id", containment.alias("share")
    )
    max_scores = (
        union_all([scores, *exact_matches])
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("containment"))
    )
    return max_scores.filter(col("containment") >= params.threshold)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, params: ContainmentParams = ContainmentParams()
) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is contaminated by any item, preserving all columns."""
    contaminated_ids = materialize(
        find_contamination(docs, items, params).select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_ids),
        docs["doc_id"] == contaminated_ids["doc_id"],
        "anti",
    )


def _match_short_items(
    texts: DataFrame, items: DataFrame, width: int
) -> list[DataFrame]:
    """Return the exact (`doc_id`, `item_id`) matches for each item length under `width` words, with a `share` of 1."""
    phrases = items.select(
        "item_id",
        F.size(_words()).alias("length"),
        array_join(_words(), " ").alias("shingle"),
    )
    short_items = phrases.filter(col("length").between(1, width - 1))

    def find_exact_matches(length: int) -> DataFrame:
        doc_shingles = texts.select(
            "doc_id", explode(_shingles(length)).alias("shingle")
        )
        index = broadcast_if_small(
            materialize(short_items.filter(col("length") == length))
        )
        return doc_shingles.join(index, "shingle").select(
            "doc_id", "item_id", lit(1.0).alias("share")
        )

    return [
        find_exact_matches(row.length)
        for row in short_items.select("length").distinct().collect()
    ]


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, params: ContainmentParams
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs with enough MinHash matches for the item's size partition."""
    items = items.withColumn(
        "partition", expr("shiftleft(1, length(bin(size(shingles))) - 1)")
    )
    sizes = sorted(
        row.partition for row in items.select("partition").distinct().collect()
    ) or [_MAX_WINDOW]
    window = min(2 * sizes[0], _MAX_WINDOW)
    num_perm = params.permutations(sizes[0], window)
    match_thresholds = [params.required_votes(size, window, num_perm) for size in sizes]
    min_matches = map_from_arrays(lit(sizes), lit(match_thresholds))[col("partition")]

    def compute_minhashes(df: DataFrame) -> DataFrame:
        return _window_minima(df, params.shingle_words, window, num_perm)

    item_versions = items.select(
        "item_id",
        xxhash64("text").alias("version"),
        min_matches.alias("required"),
        "text",
    )
    signatures = compute_minhashes(item_versions).groupBy(
        "item_id", "version", "required", "salt"
    )
    signatures = signatures.agg(F.min("minimum").alias("minimum"))
    index = broadcast_if_small(
        materialize(signatures.drop("version", "salt")), _MAX_BROADCAST_MINIMA
    )
    match_counts = (
        compute_minhashes(texts)
        .join(index, "minimum")
        .groupBy("doc_id", "item_id", "required")
        .count()
    )
    return match_counts.filter(col("count") >= col("required")).select(
        "doc_id", "item_id"
    )


def _window_minima(df: DataFrame, width: int, window: int, num_perm: int) -> DataFrame:
    """Explode `text` into one row per shingle window and permutation (`salt`), with its MinHash in `minimum`.

    A window's shingles are separate columns so that the per-permutation work stays in Spark codegen.
    """
    keys = [name for name in df.columns if name != "text"]
    window_words = window + width - 1
    windows = df.select(
        *keys, explode(_word_windows(width, window_words, stride=window)).alias("words")
    )
    word_hashes = [
        xxhash64(get("words", i)).alias(f"word_{i}") for i in range(window_words)
    ]
    hashed_df = windows.select(*keys, F.size("words").alias("n_words"), *word_hashes)

    def hash_shingle(start: int) -> Column:
        return xxhash64(*[f"word_{start + i}" for i in range(width)])

    # The last window of a text may be short, so pad it with its first shingle.
    padded_hashes = [
        when(col("n_words") >= i + width, hash_shingle(i)).otherwise(hash_shingle(0))
        for i in range(window)
    ]
    shingles = hashed_df.select(
        *keys, *[value.alias(f"shingle_{i}") for i, value in enumerate(padded_hashes)]
    )
    salts = array(*[xxhash64(lit(seed)) for seed in range(num_perm)])
    minhash = least(
        *[xxhash64(col(f"shingle_{i}").bitwiseXOR(col("salt"))) for i in range(window)]
    )
    return shingles.withColumn("salt", explode(salts)).select(
        *keys, "salt", minhash.alias("minimum")
    )


def _word_windows(width: int, window_words: int, stride: int) -> Column:
    """Split `text` into windows of up to `window_words` words, one every `stride` words while `width` words remain."""

    def slice_windows(words: Column) -> Column:
        starts = sequence(lit(1), F.size(words) - width + 1, lit(stride))
        return when(
            F.size(words) >= width,
            transform(starts, lambda start: F.slice(words, start, window_words)),
        )

    return let(_words(), slice_windows)


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _shingles(width: int) -> Column:
    return array_distinct(
        transform(
            _word_windows(width, width, stride=1), lambda words: array_join(words, " ")
        )
    )
