"""Queries that run each text operator on a full table in a data directory with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    substring_index,
    when,
)

from candlemill.llm import bpe, url_rules, vocabularies
from candlemill.llm.fertility import evaluate_quality
from candlemill.llm.html_text import extract_main_text
from candlemill.llm.jaccard_join import near_duplicate_groups
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.phrase_index import find_contamination
from candlemill.llm.repeated_spans import remove_repeats
from candlemill.llm.sharding import assign_shards
from candlemill.llm.url_rules import ALLOW, BLOCK, ListRule
from candlemill.llm.warc import read_archives, write_archives
from candlemill.workspace import new_folder

N_SHARDS = 16
PASSAGE_WORDS = 51
URL_LIST = (
    ListRule(ALLOW, "com"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL using `URL_LIST`, falling back to rules mined from labels.

    A URL that matches the list gets the list's verdict as its label. Any other URL uses the label
    of the document whose ID ends its path, and is labelled blocked if that is toxic or low quality.
    """
    pages = read(spark, data_dir, "pages")
    is_flagged = (col("quality") == 0) | (col("toxic") == 1)
    labels = (
        read(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(bool_or(is_flagged).alias("bad"))
    )
    host, path = (url_rules.url_part(col("url"), part) for part in ("host", "path"))
    doc_id = regexp_extract(path, r"/([0-9]+)[^/0-9]*/?$", 1).try_cast("long")
    blocked_by_list = (
        url_rules.match_list_rule(host, path, URL_LIST)["verdict"] == BLOCK
    )
    labelled = pages.select("url", doc_id.alias("doc_id")).join(
        labels, "doc_id", "left"
    )
    mined_rules = url_rules.mine_rules(
        labelled.withColumn("blocked", coalesce(blocked_by_list, "bad"))
    )
    return url_rules.classify_urls(pages, mined_rules, URL_LIST)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot in `doc_id` order."""
    shards = assign_shards(read(spark, data_dir, "documents"), N_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "byte_offset",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-span statistics and a checksum of its remaining text.

    `n_passage_words` counts the words in repeated passages of over 50 words, removed or not.
    """
    return remove_repeats(
        read(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
        "n_passage_words",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    licenses = scan_licenses(read(spark, data_dir, "documents"))
    return licenses.withColumn("n_spans", size("spans").cast("long")).drop(
        "mentions", "spans"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and validate every record."""
    archive_dir = new_folder(spark, "warc")
    write_archives(read(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    return read_archives(spark, archive_dir).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
        "error",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and summarize the matched items."""
    docs = read(spark, data_dir, "documents")
    items = read(spark, data_dir, "benchmark")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    return tokenize_with_checksums(read(spark, data_dir, "documents")).drop("ids")


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the multilingual vocabulary, returning token `ids` and checksums."""
    path = vocabularies.tokenizer_file(vocabularies.MULTILINGUAL_RANKS, tokenizer_dir)
    return bpe.encode(docs, bpe.Vocabulary.load(path), round_trip=True).select(
        "doc_id",
        "n_tokens",
        _sha256(col("packed")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
        "ids",
    )


def _sha256(data: Column) -> Column:
    return sha2(data, 256)
