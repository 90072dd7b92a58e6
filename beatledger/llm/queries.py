"""Queries that run each operator on the corpus tables with its standard settings.

``data`` is either a directory containing one ``<table>.parquet`` per table, or a path for each table: ``documents``
(doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Large outputs are reported as sizes and checksums so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
)

from beatledger.llm import (
    bpe,
    packing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    token_files,
    top_k,
)
from beatledger.llm.tokens import SharedTokenizer, tokenizer_file, widen_packed_ids
from beatledger.llm.url_filter import Rule, classify_urls, word_counts
from beatledger.sources.folders import output_path
from beatledger.sources.tables import DataLocation, table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# DuckDB reference query for :func:`nearest_vectors`; not designed to scale.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_corpus_table(
    spark: SparkSession, data: DataLocation, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data, table))


def without_repeated_passages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    deduplicated_df = suffix_dedup.remove_repeated_passages(
        read_corpus_table(spark, data)
    )
    return deduplicated_df.select("doc_id", "text", "removed_words", "removed_spans")


def shard_assignment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign each document a position in one of 8 shuffled shards, and report its size and checksum.

    ``law`` is always ``rows``, meaning shards are balanced by row count. Adding a shard requires a reshuffle,
    so ``grown_shard`` is null.
    """
    return sharding.assign_shards(read_corpus_table(spark, data), 8).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Train a classifier on the corpus labels and return each document's text statistics and filter result."""
    documents = read_corpus_table(spark, data)
    model = quality.train_quality_model(
        documents, read_corpus_table(spark, data, "labels")
    )
    scored_df = quality.score_quality(documents, model)
    return scored_df.select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "quality_probability"
    )


def url_verdicts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Check whether each page's URL is allowed. Host names are segmented using a lexicon built from the pages."""
    pages = read_corpus_table(spark, data, "pages")
    lexicon = word_counts(
        pages.select(regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    )
    classified_df = classify_urls(pages, lexicon, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "block_probability"
    )


def near_duplicates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group.

    Groups are connected components of fingerprints linked by a Hamming distance of at most 3.
    """
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, data: DataLocation, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of its ids and decoded text."""
    tokenizer = SharedTokenizer.load(
        spark, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    )
    encoded_df = bpe.encode(
        read_corpus_table(spark, data).select("doc_id", "text"), tokenizer
    ).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    return (
        bpe.decode(encoded_df, tokenizer)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def token_file_index(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back every document's start, length and checksum."""
    tokenizer = SharedTokenizer.load(
        spark, tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    )
    path = output_path(spark, output_dir, "token_files")
    token_files.write_token_files(
        read_corpus_table(spark, data), path, tokenizer, end_id=1
    )
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data: DataLocation, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    tokenizer = SharedTokenizer.load(
        spark, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    )
    pieces_df = packing.pack_documents(
        read_corpus_table(spark, data), tokenizer, end_id=2, capacity=1024
    )
    checksum = crc32(widen_packed_ids("ids", tokenizer.id_bytes)).alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the top 5 other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = top_k.quantize_embeddings(
        read_corpus_table(spark, data, "embeddings"), 256
    )
    return top_k.top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, 5)
