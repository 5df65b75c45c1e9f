"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, sha2, size, transform, when

from tickloom.llm import language, packing, pii
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.near_dedup import near_duplicate_groups
from tickloom.llm.pii_labelers import BASE_KINDS
from tickloom.llm.reputation import fit_reputation_model
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokenizing import get_tokenizer_path
from tickloom.llm.top_k import search_top_k
from tickloom.llm.url_filter import ALLOW, BLOCK, classify_urls, label_junk_pages
from tickloom.sources.files import create_scratch_dir
from tickloom.sources.inputs import read_repartitioned, read_table

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
TOKEN_FILE_EOS_ID = 2
SEQUENCE_EOS_ID = 0
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
QUANTIZATION_STEPS = 256


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document with the matching benchmark item and its containment score."""
    return find_contamination(
        read_repartitioned(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted on the 75% of documents that are not `held_out`."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    profiles = language.fit_profiles(docs.filter(~col("held_out")))
    return language.detect_language(docs.drop("lang"), profiles).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    return remove_repeated_lines(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_repartitioned(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to the junk rate estimated from its host, domain and suffix."""
    pages = read_repartitioned(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"),
        fit_reputation_model(label_junk_pages(pages)),
        URL_RULES,
    ).drop("url")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as encoded token IDs, then read back each document's location, length and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        read_repartitioned(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(),
        TOKEN_FILE_EOS_ID,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by inner product after quantization."""
    quantized = transform("embedding", _quantize)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return search_top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position and checksum."""
    chunks = packing.tokenize_and_split(
        read_repartitioned(spark, data_dir, "documents"),
        get_tokenizer_path(),
        SEQUENCE_EOS_ID,
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("pii", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(docs, pii.train_pii_model(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(pii.format_spans(base_spans), 256).alias("base_sha256"),
        pii.format_spans(col("pii")).alias("spans"),
    )


def _quantize(component: Column) -> Column:
    """Quantize a vector component to an integer. Non-finite values become null, which excludes the vector."""
    scaled = component.cast("double") * QUANTIZATION_STEPS
    return when(F.abs(scaled) < float("inf"), floor(scaled))
