"""Line-level deduplication: remove runs of lines that occur earlier in the corpus.

Text is split on line feeds, lines are trimmed before comparison, and blank lines are skipped. A unique
line cannot be part of a repeat, so only duplicate lines get a line id. Each contiguous span of them
in a document is one sequence in a suffix array. Its longest common prefix (LCP) intervals give, for each
position, the longest run that also starts earlier: in a document with a smaller `doc_id`, or earlier
in the same document. The first occurrence of a line is always kept.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.frames import let, with_lookup
from tickloom.llm.suffix_array import find_longest_previous_factors, build_suffix_array
from tickloom.session import materialize

MIN_RUN_CHARS = 50

_DOCUMENT_KEYS = ("doc_id", "text_key")
_RUNS_TYPE = "array<struct<first_line int, last_line int>>"


def remove_repeated_lines(
    docs: DataFrame, min_run_chars: int = MIN_RUN_CHARS
) -> DataFrame:
    """Remove from each `text` later occurrences of line runs with a weighted length of at least `min_run_chars`.

    A line's character count is weighted by the number of other documents containing it (minimum 1). This
    removes short boilerplate at any position but keeps short phrases that a few documents share by chance.
    A line with no letter or digit, such as a closing brace, always has weight 1.

    Adds `removed_runs`, the first and last line of each maximal repeated run (zero-based; runs may
    overlap), and `removed_lines`, the number of lines removed, including blank lines inside a run.

    Every row is returned. Null text stays null, and a fully duplicated text becomes empty. Rows with a null
    `doc_id` cannot be ordered and are left unchanged. Rows with the same `doc_id` and text count as one
    document; different texts with the same `doc_id` are ordered by hash. Existing output columns
    are overwritten.
    """
    runs = sort_array(collect_list(struct("first_line", "last_line")))
    doc_runs_df = (
        _find_repeated_runs(docs, min_run_chars)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(runs.alias("runs"))
    )
    annotated_df = with_lookup(
        docs,
        doc_runs_df,
        {"doc_id": col("doc_id"), "text_key": xxhash64("text")},
        lambda match: {
            "removed_runs": coalesce(match["runs"], array().cast(_RUNS_TYPE))
        },
    )
    runs = col("removed_runs")
    deduped_text = when(
        size(runs) > 0,
        let(split("text", "\n"), lambda lines: _remove_runs(lines, runs)),
    )
    return annotated_df.withColumns(
        {
            "text": deduped_text.otherwise(col("text")),
            "removed_lines": _count_covered_lines(runs),
        }
    )


def _find_repeated_runs(docs: DataFrame, min_run_chars: int) -> DataFrame:
    lines_df = _find_duplicate_lines(docs)
    repeats_df = find_longest_previous_factors(build_suffix_array(lines_df))
    # Among runs that end on the same line, the one that starts first contains the others.
    end = col("position") + col("shared") - 1
    maximal_runs_df = repeats_df.groupBy(end.alias("end")).agg(
        F.min("position").alias("position")
    )
    chars_before = col("chars_through") - col("chars")
    starts_df = lines_df.select(
        "position",
        *_DOCUMENT_KEYS,
        col("line").alias("first_line"),
        chars_before.alias("chars_before"),
    )
    ends_df = lines_df.select(
        col("position").alias("end"), col("line").alias("last_line"), "chars_through"
    )
    runs_df = maximal_runs_df.join(ends_df, "end").join(starts_df, "position")
    return runs_df.filter(col("chars_through") - col("chars_before") >= min_run_chars)


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once as suffix array input, with positions in corpus order.

    `chars` is the weighted character count that each line contributes to a run.
    """
    lines_df = materialize(_explode_lines(docs))
    counts_df = lines_df.groupBy("digest").agg(
        F.count("*").alias("copies"), count_distinct(*_DOCUMENT_KEYS).alias("documents")
    )
    duplicates_df = counts_df.filter(col("copies") > 1)
    line_ids_df = materialize(
        duplicates_df.select(
            "digest", "documents", monotonically_increasing_id().alias("symbol")
        )
    )
    weight = when(
        col("has_words") & (col("documents") > 1), col("documents") - 1
    ).otherwise(1)
    weighted_df = lines_df.join(line_ids_df, "digest").withColumn(
        "chars", col("chars") * weight
    )
    partitioned_df = (
        weighted_df.drop("digest", "documents", "has_words")
        .repartitionByRange(*_DOCUMENT_KEYS)
        .distinct()
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("index")
    span_window = Window.partitionBy(*_DOCUMENT_KEYS, "stretch")
    return materialize(
        partitioned_df.withColumn(
            "stretch", col("index") - row_number().over(doc_window)
        )
        .withColumn("chars_through", F.sum("chars").over(doc_window))
        .withColumns(
            {
                "head": F.min("index").over(span_window),
                "length": F.count("*").over(span_window),
            }
        )
        .sortWithinPartitions(*_DOCUMENT_KEYS, "index")
        .withColumn("position", monotonically_increasing_id())
        .withColumn("sequence", col("position") - col("index") + col("head"))
        .drop("stretch", "head", "index")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return a row per non-blank line: line number, `index` among non-blank lines, length, `has_words` and MD5 digest."""

    def to_line_struct(content: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("line"),
            btrim(content, lit(string.whitespace)).alias("content"),
        )

    non_blank_lines = F.filter(
        transform(split("text", "\n"), to_line_struct),
        lambda entry: entry["content"] != "",
    )
    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", xxhash64("text").alias("text_key"), "text"
    )
    return texts.select(
        *_DOCUMENT_KEYS, posexplode(non_blank_lines).alias("index", "entry")
    ).select(
        *_DOCUMENT_KEYS,
        "index",
        "entry.line",
        length("entry.content").alias("chars"),
        col("entry.content").rlike(r"[\p{L}\p{N}]").alias("has_words"),
        unhex(md5("entry.content")).alias("digest"),
    )


def _remove_runs(lines: Column, runs: Column) -> Column:
    """Concatenate the lines outside `runs`. Runs must be in ascending order of both first and last line."""
    starts = array_prepend(transform(runs["last_line"], lambda line: line + 1), 0)
    stops = array_append(runs["first_line"], size(lines))
    retained_slices = zip_with(
        starts,
        stops,
        lambda start, stop: F.slice(lines, start + 1, greatest(start, stop) - start),
    )
    return array_join(flatten(retained_slices), "\n")


def _count_covered_lines(runs: Column) -> Column:
    def count_non_overlapping_lines(run: Column, index: Column) -> Column:
        return run["last_line"] - greatest(
            run["first_line"] - 1, get(runs, index - 1)["last_line"]
        )

    return aggregate(
        transform(runs, count_non_overlapping_lines),
        lit(0),
        lambda acc, count: acc + count,
    )
