"""Read and write a corpus as Huffman-coded token ids, in ascending `doc_id` order.

The folder holds three tables. Parquet is used only as a container, so that Spark commits the output of
retried tasks exactly once on any file system.

* `code`: the code length (`bits`) of each observed `token_id`, derived from its corpus frequency. The
  code is canonical, so the lengths fully determine it.
* `segments`: one file per `shard`, where each row holds about a million ids from whole documents.
  `payload` is their concatenated codewords. `checkpoints` has the bit offset of every block of
  `BLOCK_TOKENS` ids, so blocks can be decoded independently or in parallel.
* `shards`: the starting token offset of each shard. It is written last and marks the folder complete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, spark_partition_id

from tickloom.llm.frames import broadcast_if_small
from tickloom.llm.huffman import HuffmanCode, length_limited_code_lengths
from tickloom.llm.tasks import ship_package, iter_slices
from tickloom.llm.tokenizing import (
    pack_ids,
    unpack_ids,
    get_vocabulary_size,
    with_token_ids,
)
from tickloom.session import materialize
from tickloom.sources.files import join_path

MAX_CODE_BITS = 18
SEGMENT_TOKENS = 1 << 20

_MAX_BROADCAST_SHARDS = 4_000_000
_SEGMENT_SCHEMA = "start long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary"
_DOCUMENT_SCHEMA = "shard int, doc_id long, start long, n_tokens long, ids binary"

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    max_code_bits: int = MAX_CODE_BITS,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each full `text`, append `eos_id`, and write the encoded ids to `folder`, which must be new.

    Rows are not deduplicated. Null or empty text yields only `eos_id`, a null `doc_id` sorts first,
    and empty input produces a folder that reads back as empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    n_ids = max(get_vocabulary_size(tokenizer_path), eos_id + 1)
    id_bytes = 2 if n_ids <= 1 << 16 else 4
    texts = docs.select(col("doc_id").cast("long"), "text")
    tokenized = materialize(
        with_token_ids(texts, tokenizer_path, eos_id, id_bytes).drop("text"),
        compression="zstd",
    )

    partial_counts = tokenized.select("ids").mapInArrow(
        partial(_count_token_ids, n_ids, id_bytes), "token_id long, n long"
    )
    # Safe to collect on the driver: at most one row per vocabulary id.
    counts = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("token_id")
    )
    ids = counts["token_id"].to_numpy()
    bits = length_limited_code_lengths(counts["n"].to_numpy(), max_code_bits)
    spark.createDataFrame(pa.table({"token_id": ids, "bits": bits})).coalesce(
        1
    ).write.parquet(join_path(folder, "code"))

    sort_keys = ["doc_id", crc32("ids")]
    sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    segments = sorted_docs.mapInArrow(
        partial(_encode_segments, HuffmanCode(ids, bits), id_bytes, segment_tokens),
        _SEGMENT_SCHEMA,
    )
    segments.withColumn("shard", spark_partition_id()).write.parquet(
        join_path(folder, "segments"), compression="none"
    )
    _compute_shard_offsets(
        spark.read.parquet(join_path(folder, "segments"))
    ).write.parquet(join_path(folder, "shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` holds unsigned little-endian 32-bit integers, including the EOS id.
    """
    ship_package(spark)
    code_lengths = spark.read.parquet(join_path(folder, "code")).toArrow()
    code = HuffmanCode(
        code_lengths["token_id"].to_numpy(), code_lengths["bits"].to_numpy()
    )
    decoded = spark.read.parquet(join_path(folder, "segments")).mapInArrow(
        partial(_decode_segments, code), _DOCUMENT_SCHEMA
    )
    shards = broadcast_if_small(
        spark.read.parquet(join_path(folder, "shards")), _MAX_BROADCAST_SHARDS
    )
    global_offset = col("shard_start") + col("start")
    return decoded.join(shards, "shard").select(
        "doc_id", global_offset.alias("start"), "n_tokens", "ids"
    )


def _compute_shard_offsets(segments: DataFrame) -> DataFrame:
    """Return each shard's starting token offset. The unpartitioned window sees only one row per file."""
    segment_size = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    return (
        segments.groupBy("shard")
        .agg(F.sum(segment_size).alias("n_tokens"))
        .select("shard", offset.alias("shard_start"))
    )


def _count_token_ids(n_ids: int, id_bytes: int, batches: Batches) -> Batches:
    counts = np.zeros(n_ids, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["ids"]):
            counts += np.bincount(
                unpack_ids(batch["ids"][row_slice], id_bytes)[0], minlength=n_ids
            )
    observed_ids = np.flatnonzero(counts)
    yield pa.record_batch({"token_id": observed_ids, "n": counts[observed_ids]})


def _encode_segments(
    code: HuffmanCode, id_bytes: int, segment_tokens: int, batches: Batches
) -> Batches:
    start, int64_list_type = 0, pa.list_(pa.int64())
    for batch in batches:
        for row_slice in iter_slices(
            batch["ids"], segment_tokens * id_bytes, max_rows=len(batch)
        ):
            ids, offsets = unpack_ids(batch["ids"][row_slice], id_bytes)
            payload, checkpoints = code.encode(ids)
            yield pa.record_batch(
                {
                    "start": [start],
                    "doc_ids": pa.array(
                        [batch["doc_id"][row_slice].to_pylist()], int64_list_type
                    ),
                    "lengths": pa.array([np.diff(offsets)], int64_list_type),
                    "checkpoints": pa.array([checkpoints], int64_list_type),
                    "payload": [payload],
                }
            )
            start += len(ids)


def _decode_segments(code: HuffmanCode, batches: Batches) -> Batches:
    for batch in batches:
        for segment in batch.to_struct_array():
            lengths = segment["lengths"].values.to_numpy()
            offsets = np.concatenate([[0], lengths.cumsum()])
            ids = code.decode(
                segment["payload"].as_py(),
                segment["checkpoints"].values.to_numpy(),
                offsets[-1],
            )
            yield pa.record_batch(
                {
                    "shard": pa.repeat(segment["shard"], len(lengths)),
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pack_ids(ids, offsets),
                }
            )
