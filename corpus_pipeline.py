"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, regardless of name, and return an empty DataFrame for empty input. Texts are never
truncated. Only `text` needs a value: nulls in other columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from candlemill.llm.fertility import evaluate_quality
from candlemill.llm.frames import pack_passthrough, column
from candlemill.llm.jaccard_join import drop_near_duplicates
from candlemill.llm.phrase_index import find_contamination
from candlemill.llm.prefix_free import ParsingConfig
from candlemill.llm.queries import tokenize_with_checksums, read
from candlemill.llm.repeated_spans import remove_repeats
from candlemill.llm.scratch import scratch, stored

# Target passages of more than 50 words; 50 short words take about 200 bytes.
PASSAGES = ParsingConfig(length=200)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicate rows are all kept or all dropped."""
    evaluated_df = evaluate_quality(_pack_columns(docs, "lang"), keep=["row", "text"])
    return _unpack_columns(evaluated_df.filter("kept"), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages and recompute `n_chars` for changed rows.

    Documents left blank are dropped, including duplicate rows at least one passage long. Documents
    with nothing removed pass through unchanged, even if their text is null or empty.
    """
    cleaned_df = remove_repeats(
        _pack_columns(docs), PASSAGES, whole_characters=True, keep=["row", "has_text"]
    )
    is_changed = col("n_removed") > 0
    cleaned_df = cleaned_df.withColumn(
        "text", when(col("has_text"), col("kept").cast("string"))
    )
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    cleaned_df = cleaned_df.withColumn("row", col("row").withField("n_chars", n_chars))
    return _unpack_columns(
        cleaned_df.filter(~is_changed | col("text").rlike(r"\S")), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with a benchmark item. Null and empty texts are kept."""
    benchmark_df = read(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _pack_columns(docs, "doc_id"), benchmark_df, keep=["row", "text"]
    )
    return _unpack_columns(flagged_df.filter(~col("contaminated")), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, with checksums of the ids and decoded text. Null text has no tokens."""
    return tokenize_with_checksums(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, writing and rereading Parquet after each."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with scratch(spark, "corpus-pipeline") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), final_name)


def _pack_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack all columns except `text` into a struct so operator outputs cannot overwrite them.

    `text` and `extra_columns` remain available as top-level columns.
    """
    passthrough = pack_passthrough([name for name in docs.columns if name != "text"])
    return docs.select(
        passthrough, "text", col("text").isNotNull().alias("has_text"), *extra_columns
    )


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select("row.*", "text").select(*map(column, original_df.columns))
