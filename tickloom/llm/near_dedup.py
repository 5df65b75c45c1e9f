"""Near-duplicate detection using min-max hash LSH, verified by Jaccard similarity on full shingle sets.

1. Documents with identical shingle sets are represented by the one with the smallest `doc_id`.
2. Representatives whose signatures match in a band share a bucket. With the default settings,
   a pair with exactly 75% similarity is missed with a probability of 2 in a million.
3. Buckets anchored on the same document are merged into a cell, so each text is shuffled about once
   instead of once per band. A task compares a cell's sets and emits one edge per document, never all pairs.
4. A cell too large for one task is hash-partitioned into chunks, with its most central document (the pivot)
   replicated to each. Documents linked to the pivot form one group, so even a huge group takes linear work.
5. The remaining documents are compared with the whole cell, one chunk pair at a time, so no edge is missed.
   Only documents with too many unique shingles to match anything in the cell are pruned.
6. The connected components of the resulting graph are the duplicate groups.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.components import connected_components
from tickloom.llm.frames import broadcast_if_small
from tickloom.llm.shingles import MinMaxHash, cluster_by_jaccard, build_shingle_sets
from tickloom.llm.tasks import sanitized_text, with_text_results
from tickloom.session import materialize


@dataclass(frozen=True)
class SimilarityParams:
    """Settings for shingling, the similarity threshold, LSH banding and the approximate chunk size per task."""

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_size: int = 5
    chunk_documents: int = 400
    chunk_shingles: int = 400_000


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest `doc_id` in the group, and `kept` is true for rows with that id.
    Texts that are null or have no words match nothing. Rows with the same `doc_id` belong to the same
    group. Rows with a null `doc_id` belong to no group: `component_id` is null and `kept` is false.
    Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    signatures_df = with_text_results(
        texts,
        partial(_compute_signatures, similarity),
        "n_shingles long, set_key binary, bands array<long>",
    )
    signatures_df = materialize(signatures_df.drop("text"))
    valid_df = signatures_df.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    distinct_sets_df = valid_df.groupBy("set_key", "n_shingles", "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    near_edges_df = _verify_candidate_links(
        _assign_cells(distinct_sets_df), texts, similarity
    )
    components_df = connected_components(
        near_edges_df.unionByName(_link_exact_duplicates(valid_df))
    )
    component_id = coalesce("root", "doc_id")
    return signatures_df.join(
        components_df, col("doc_id") == col("node"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        coalesce(component_id == col("doc_id"), lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return one row for the smallest `doc_id` in each near-duplicate group, preserving all columns."""
    kept_ids_df = (
        near_duplicate_groups(docs, similarity).filter("kept").select("doc_id")
    )
    return (
        docs.join(kept_ids_df, "doc_id", "semi")
        .dropDuplicates(["doc_id"])
        .select(docs["*"])
    )


def _link_exact_duplicates(signatures_df: DataFrame) -> DataFrame:
    set_counts_df = signatures_df.groupBy("set_key").agg(
        F.min("doc_id").alias("root"), count("*").alias("copies")
    )
    edges_df = signatures_df.join(
        broadcast_if_small(materialize(set_counts_df.filter(col("copies") > 1))),
        "set_key",
    )
    return edges_df.filter(col("doc_id") != col("root")).select(
        col("doc_id").alias("node"), "root"
    )


def _assign_cells(distinct_sets_df: DataFrame) -> DataFrame:
    """Return the documents in each `cell` with their bucket collision counts (`meetings`).

    A bucket's leader is its smallest `doc_id`. Its cell is the smallest `doc_id` sharing any bucket with that leader.
    """
    entries_df = distinct_sets_df.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets_df = broadcast_if_small(
        materialize(buckets_df.filter(col("size") > 1))
    )
    collisions = entries_df.join(shared_buckets_df, "bucket").groupBy(
        "doc_id", "leader"
    )
    collisions = materialize(
        collisions.agg(
            F.max("n_shingles").alias("n_shingles"), F.sum("size").alias("meetings")
        )
    )
    leader_cells_df = materialize(
        collisions.groupBy("doc_id").min("leader").toDF("leader", "cell")
    )
    grouped_members = collisions.join(
        broadcast_if_small(leader_cells_df), "leader"
    ).groupBy("cell", "doc_id")
    return materialize(
        grouped_members.agg(
            F.max("n_shingles").alias("n_shingles"), F.sum("meetings").alias("meetings")
        )
    )


def _verify_candidate_links(
    members_df: DataFrame, texts: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    pivot = max_by("doc_id", struct("meetings", "doc_id"))
    cells_df = materialize(
        members_df.groupBy("cell").agg(
            pivot.alias("pivot"), _num_chunks(similarity).alias("chunks")
        )
    )
    candidates_df = texts.join(broadcast_if_small(members_df), "doc_id").join(
        broadcast_if_small(cells_df), "cell"
    )
    candidates_df = materialize(candidates_df.withColumn("text", sanitized_text()))

    is_pivot = col("doc_id") == col("pivot")
    chunk_ids = when(is_pivot, sequence(lit(0), col("chunks") - 1)).otherwise(
        array(_hash_to_chunk("chunks"))
    )
    clusters_df = materialize(
        _compare(candidates_df.withColumn("part", explode(chunk_ids)), similarity)
    )
    large_cells_df = candidates_df.filter(col("chunks") > 1)
    if not cells_df.filter(col("chunks") > 1).isEmpty():
        clusters_df = clusters_df.unionByName(
            _compare(
                _build_chunk_pairs(large_cells_df, clusters_df, similarity), similarity
            )
        )
    return clusters_df.filter(col("doc_id") != col("root")).select(
        col("doc_id").alias("node"), "root"
    )


def _build_chunk_pairs(
    large_cells_df: DataFrame, clusters_df: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Pair each chunk of documents not linked to their cell's pivot with every chunk of that cell."""
    link_status_df = clusters_df.groupBy("cell", "doc_id").agg(
        (~bool_or("with_pivot")).alias("loose")
    )
    candidates_df = materialize(
        _prune_unmatchable_docs(large_cells_df, similarity).join(
            link_status_df, ["cell", "doc_id"]
        )
    )
    is_unlinked = col("loose")
    chunk_counts_df = candidates_df.groupBy("cell").agg(
        _num_chunks(similarity, is_unlinked).alias("n_loose"),
        _num_chunks(similarity, ~is_unlinked).alias("n_settled"),
    )
    chunk_counts_df = materialize(chunk_counts_df.filter(col("n_loose") > 0))
    chunk_id = when(is_unlinked, _hash_to_chunk("n_loose")).otherwise(
        col("n_loose") + _hash_to_chunk("n_settled")
    )
    partner_ids = sequence(
        lit(0), col("n_loose") + when(is_unlinked, col("n_settled")).otherwise(0) - 1
    )
    pairs_df = candidates_df.join(
        broadcast_if_small(chunk_counts_df), "cell"
    ).withColumn("partner", explode(partner_ids))
    return pairs_df.withColumn(
        "part",
        shiftleft(least(chunk_id, "partner"), 32) + greatest(chunk_id, "partner"),
    )


def _prune_unmatchable_docs(
    members_df: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Drop documents that share too few shingles with the rest of their cell to reach the similarity threshold."""
    sets_df = with_text_results(
        members_df.select("cell", "doc_id", "text"),
        partial(_compute_shingle_arrays, similarity),
        "set array<long>",
    )
    shingles_df = sets_df.select(
        "cell", "doc_id", size("set").alias("size"), explode("set").alias("shingle")
    )
    doc_frequencies_df = shingles_df.groupBy("cell", "shingle").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unique_counts_df = (
        doc_frequencies_df.filter(col("holders") == 1)
        .groupBy("cell", "doc_id", "size")
        .count()
    )
    unmatchable_df = unique_counts_df.filter(
        100 * (col("size") - col("count")) < similarity.min_percent * col("size")
    )
    # Multiple texts with the same id would be counted as one document here, so they are never pruned.
    single_text_df = (
        members_df.groupBy("cell", "doc_id")
        .agg(count("*").alias("texts"))
        .filter(col("texts") == 1)
    )
    return members_df.join(
        unmatchable_df.join(single_text_df, ["cell", "doc_id"]),
        ["cell", "doc_id"],
        "anti",
    )


def _num_chunks(
    similarity: SimilarityParams, condition: Column | None = None
) -> Column:
    """Compute how many chunks a group needs from the count and size of its documents, filtered by `condition` if given."""
    min_weight = similarity.chunk_shingles // similarity.chunk_documents
    weight = greatest("n_shingles", lit(min_weight))
    total_weight = F.sum(
        weight if condition is None else when(condition, weight).otherwise(0)
    )
    return ceil(total_weight / similarity.chunk_shingles)


def _hash_to_chunk(num_chunks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_chunks_col))


def _compare(members_df: DataFrame, similarity: SimilarityParams) -> DataFrame:
    grouped_members = members_df.select(
        "cell", "part", "doc_id", "pivot", "text"
    ).groupBy("cell", "part")

    def cluster_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        doc_ids = table["doc_id"].to_numpy()
        shingle_sets = build_shingle_sets(
            table["text"].combine_chunks(), similarity.shingle_words
        )
        roots = doc_ids[cluster_by_jaccard(shingle_sets, similarity.min_percent)]
        in_pivot_cluster = np.isin(roots, roots[doc_ids == table["pivot"][0].as_py()])
        return pa.table(
            {
                "cell": table["cell"],
                "doc_id": doc_ids,
                "root": roots,
                "with_pivot": in_pivot_cluster,
            }
        )

    return grouped_members.applyInArrow(
        cluster_group, "cell long, doc_id long, root long, with_pivot boolean"
    )


def _compute_signatures(similarity: SimilarityParams, texts: pa.Array) -> dict:
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_key": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "bands": MinMaxHash(similarity.bands, similarity.band_size).band_keys(
            shingle_sets
        ),
    }


def _compute_shingle_arrays(similarity: SimilarityParams, texts: pa.Array) -> dict:
    return {
        "set": [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(texts, similarity.shingle_words)
        ]
    }
