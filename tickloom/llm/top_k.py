"""Exact top-k maximum inner product search using columnar branch and bound (de Vries et al., 2002).

Queries and candidates are each hash-partitioned into blocks, and a task searches one candidate block for
one query block, so neither side is broadcast or has to fit in memory. The task stores its candidates by
dimension and accumulates a query's scores a few dimensions at a time. The contribution of the remaining
dimensions is at most the product of the two vectors' suffix norms. Candidates whose upper bound is
below the k-th best score are pruned, and their remaining dimensions are never read.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tickloom.llm.tasks import ship_package
from tickloom.session import materialize

# Tolerance for floating-point rounding in the bounds, as a fraction of the maximum possible score.
_BOUND_TOLERANCE = 1e-9
# Maximum squared norms for which inner products cannot overflow.
_MAX_MASS = {"long": 2.0**62, "double": 1e300}


@dataclass(frozen=True)
class BlockSizes:
    """Approximate `queries` and `candidates` per task, and the number of `dimensions` scored between pruning steps."""

    queries: int = 8192
    candidates: int = 32768
    dimensions: int = 8


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return up to `k` top candidates per query: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Scores are exact integers if both hold integers, otherwise
    doubles. Ties go to the smaller `vec_id`, and self-matches by id are excluded. Shorter vectors are
    zero-padded. Rows are dropped if the id, the vector or a component is null, or if a component is
    non-finite or large enough to overflow a score. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    spark = queries.sparkSession
    ship_package(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(queries, numeric_type), _prepare_vectors(
        candidates, numeric_type
    )
    grid_rows = max(1, math.ceil(queries.count() / block_sizes.queries))
    grid_cols = math.ceil(
        max(
            candidates.count() / block_sizes.candidates,
            spark.sparkContext.defaultParallelism / grid_rows,
        )
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, block_sizes.dimensions)

    tiles = _tile_vectors(queries, row=grid_rows, column=grid_cols).cogroup(
        _tile_vectors(candidates, column=grid_cols, row=grid_rows)
    )
    local_top_k = tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    valid = vectors.filter(
        isnotnull("vec_id") & (squared_norm <= _MAX_MASS[numeric_type])
    )
    typed = valid.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    )
    return materialize(
        typed.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _tile_vectors(vectors: DataFrame, **axes: int) -> GroupedData:
    """Hash-partition vectors along the first axis of the task grid and replicate them along the second."""
    (partition_axis, n_partitions), (replica_axis, n_replicas) = axes.items()
    partitioned = vectors.withColumn(
        partition_axis, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    )
    return partitioned.withColumn(
        replica_axis, explode(sequence(lit(0), lit(n_replicas - 1)))
    ).groupBy("row", "column")


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, step: int
) -> pa.Table:
    vectors = [table["embedding"].combine_chunks() for table in (queries, candidates)]
    max_dims = max(side.value_lengths().to_numpy().max(initial=1) for side in vectors)
    query_matrix, candidate_matrix = (
        _to_column_matrix(side, -(-max_dims // step) * step) for side in vectors
    )
    # Order dimensions by descending sum of squares so the bounds tighten as early as possible.
    dim_order = np.argsort(-np.square(candidate_matrix, dtype=float).sum(axis=1))
    query_matrix, candidate_matrix = (
        side[dim_order].reshape(len(dim_order) // step, step, side.shape[1])
        for side in (query_matrix, candidate_matrix)
    )
    query_norms = compute_suffix_norms(query_matrix)
    candidate_norms = compute_suffix_norms(candidate_matrix)
    ids = candidates["vec_id"].to_numpy()
    results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), candidate_matrix[0, 0, :0])
    ]
    for i, query_id in enumerate(queries["vec_id"].to_pylist()):
        eligible = np.flatnonzero(ids != query_id)
        active, scores = prune_and_score_candidates(
            query_matrix[..., i],
            query_norms[:, i],
            candidate_matrix,
            candidate_norms,
            eligible,
            k,
        )
        top_k = np.lexsort([ids[active], -scores])[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[active[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def prune_and_score_candidates(
    query: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    active: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune `active` candidates that cannot reach the top `k`, and return the remaining indices and full scores."""
    scores = np.zeros(len(active), candidates.dtype)
    lower_bound = -np.inf
    tolerance = _BOUND_TOLERANCE * query_norms[0] * candidate_norms[0].max(initial=0)
    for blocks_done in range(1, len(candidates) + 1):
        scores += np.einsum(
            "d,dn->n",
            query[blocks_done - 1],
            candidates[blocks_done - 1].take(active, axis=1),
        )
        if blocks_done < len(candidates) and len(active) > k:
            # Fully scoring the current top k gives a lower bound on the k-th best score.
            top_k = scores.argpartition(-k)[-k:]
            residual_scores = np.einsum(
                "bd,bdn->n",
                query[blocks_done:],
                candidates[blocks_done:, :, active[top_k]],
            )
            lower_bound = max(lower_bound, (scores[top_k] + residual_scores).min())
            unpruned = np.flatnonzero(
                scores
                + query_norms[blocks_done] * candidate_norms[blocks_done].take(active)
                >= lower_bound - tolerance
            )
            active = active.take(unpruned)
            scores = scores.take(unpruned)
    return active, scores


def _to_column_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per dimension and one column per vector."""
    values = vectors.flatten().to_numpy()
    padded = np.zeros((len(vectors), dimensions), values.dtype)
    padded[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = values
    return np.ascontiguousarray(padded.T)


def compute_suffix_norms(blocks: np.ndarray) -> np.ndarray:
    """For each dimension block and vector, return the L2 norm over that block and all later ones."""
    return np.sqrt(
        np.square(blocks, dtype=float).sum(axis=1)[::-1].cumsum(axis=0)[::-1]
    )
