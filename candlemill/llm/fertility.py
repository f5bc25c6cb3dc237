"""Text quality filters based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so they encode it as long, varied tokens.
Noisy text fragments into short tokens or raw bytes, while lists and repetitive text reuse a few
tokens. Typical values depend on the language and script, so the rejection thresholds do too.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    map_from_arrays,
    max_by,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from candlemill.llm import arrays, vocabularies
from candlemill.llm.frames import (
    pack_passthrough,
    column,
    map_texts,
    salted_join,
    unpack_passthrough,
    utf8,
)
from candlemill.llm.scratch import stored
from candlemill.workspace import materialize

SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
REPEAT_WIDTH = 5
MEASURE_BYTES = 4 << 20
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_tokens long, chars_per_token double, byte_fallback_share double, "
    "token_entropy double, collision_entropy double"
)
LANGUAGE_RELATIVE_METRICS = ("chars_per_token", "collision_entropy")

# Letter patterns for scripts with dedicated thresholds. All remaining letters are "other".
SCRIPT_LETTERS = {
    "latin": r"\p{Latin}",
    "cyrillic": r"\p{Cyrillic}",
    "cjk": r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]",
    "other": r"\p{L}",
}
SCRIPTS = (*SCRIPT_LETTERS, "none")


@dataclass(frozen=True)
class ScriptThresholds:
    """Absolute metric limits for prose in a given script."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float


SCRIPT_THRESHOLDS = {
    "latin": ScriptThresholds(1.3, 8.0, 0.25),
    "cyrillic": ScriptThresholds(1.2, 8.0, 0.25),
    "cjk": ScriptThresholds(0.4, 4.0, 0.9),
    "other": ScriptThresholds(0.25, 6.0, 1.0),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    Language thresholds are a fraction of the median for texts in the same language and script.
    Short texts have higher variance, so the fraction is lowered by `scatter / sqrt(n_tokens)`.

    Prose in some "other" scripts is encoded almost entirely as raw bytes, so no fixed threshold
    separates it from noise. When such texts make up less than `rare_script_share` of a declared
    language, they must meet the thresholds of its dominant script, including byte fallback.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    script_bands: Mapping[str, ScriptThresholds] = field(
        default_factory=SCRIPT_THRESHOLDS.copy
    )
    min_token_entropy: float = 2.5
    chars_per_token_share: float = 0.85
    collision_entropy_share: float = 0.85
    scatter: float = 1.5
    rare_script_share: float = 0.1


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tokenizer_dir: str | None = None,
    text_col: str = "text",
    language_col: str | None = "lang",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `TextProfiler` metrics, `base_failed`, `kept` and rejection `reason`.

    `base_failed` flags texts with too few words, or too many words in repeated 5-grams. Other
    texts are kept unless they have no letters or violate a script or language threshold.

    Null or empty texts get zero counts and null ratios, and fail. Long texts are not truncated.
    A null language is treated as a separate language, and threshold bounds are inclusive.
    Duplicate rows get the same result, columns outside `keep` are ignored, and empty input
    returns no rows.
    """
    ranks = vocabularies.read_ranks(
        vocabularies.tokenizer_file(vocabularies.MULTILINGUAL_RANKS, tokenizer_dir)
    )
    piece_model = vocabularies.tokenizer_file(
        vocabularies.PIECE_MODEL, tokenizer_dir
    ).read_bytes()
    language = (column(language_col) if language_col else lit(None)).cast("string")
    df = docs.select(
        pack_passthrough(keep), language.alias("language"), utf8(text_col).alias("text")
    )
    df = map_texts(
        df,
        lambda: TextProfiler(ranks, piece_model).measure,
        METRICS_SCHEMA,
        MEASURE_BYTES,
    )
    metric_cols = df.columns[2:]
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    group_key = to_json(struct("language", "script"))
    df = materialize(
        df.withColumns({"base_failed": too_short | repetitive, "group": group_key})
    )
    medians_df = _group_medians(df.filter(~col("base_failed")))
    thresholds_df = stored(_group_thresholds(medians_df, rules), "language-bands")

    reason = when(too_short, "too_short").when(repetitive, "repetitive")
    for name, is_violated in _threshold_violations(rules).items():
        reason = reason.when(is_violated, name)
    df = salted_join(df, thresholds_df, "group", "n_texts", "n_tokens", "left")
    df = df.withColumns({"reason": reason, "kept": reason.isNull()})
    return unpack_passthrough(
        df, [*metric_cols[:5], "base_failed", "kept", "reason", *metric_cols[5:]]
    )


def _group_medians(df: DataFrame) -> DataFrame:
    """Compute each group's lower medians to two decimals, using pre-aggregated histograms."""
    long_df = df.unpivot("group", list(LANGUAGE_RELATIVE_METRICS), "measure", "value")
    histogram = long_df.groupBy(
        "group", "measure", F.round("value", 2).alias("value")
    ).count()
    window = Window.partitionBy("group", "measure")
    histogram = histogram.withColumns(
        {
            "seen": F.sum("count").over(window.orderBy("value")),
            "total": F.sum("count").over(window),
        }
    )
    median_exprs = (
        F.min(when(col("measure") == name, col("value"))).alias(f"median_{name}")
        for name in LANGUAGE_RELATIVE_METRICS
    )
    upper_half = histogram.filter(2 * col("seen") >= col("total"))
    return upper_half.groupBy("group").agg(
        F.max("total").alias("n_texts"), *median_exprs
    )


def _group_thresholds(medians_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Assign each group its own `band_script` and medians, or its language's dominant ones."""
    group = from_json("group", "language string, script string")
    language_window = Window.partitionBy(group["language"])
    median_cols = [f"median_{name}" for name in LANGUAGE_RELATIVE_METRICS]
    baseline = struct(group["script"].alias("band_script"), *median_cols)
    n_with_letters = when(group["script"] != "none", col("n_texts")).otherwise(0)
    dominant = max_by(baseline, struct(n_with_letters, group["script"])).over(
        language_window
    )
    is_rare = col("n_texts") < rules.rare_script_share * F.sum(n_with_letters).over(
        language_window
    )
    use_dominant = (
        is_rare & (group["script"] == "other") & group["language"].isNotNull()
    )
    thresholds_df = medians_df.withColumn(
        "band", when(use_dominant, dominant).otherwise(baseline)
    )
    return thresholds_df.select("group", "n_texts", "band.*")


def _threshold_violations(rules: QualityRules) -> dict[str, Column]:
    def get_script_limit(name: str) -> Column:
        by_script = rules.script_bands
        limits = lit(
            [float(getattr(thresholds, name)) for thresholds in by_script.values()]
        )
        return map_from_arrays(lit(list(by_script)), limits)[col("band_script")]

    def is_below_language_threshold(metric: str, fraction: float) -> Column:
        tolerance = try_divide(lit(rules.scatter), sqrt("n_tokens"))
        return col(metric) < col(f"median_{metric}") * (fraction - tolerance)

    in_script_range = col("chars_per_token").between(
        get_script_limit("min_chars_per_token"), get_script_limit("max_chars_per_token")
    )
    is_fragmented = is_below_language_threshold(
        "chars_per_token", rules.chars_per_token_share
    )
    is_low_entropy = is_below_language_threshold(
        "collision_entropy", rules.collision_entropy_share
    )
    return {
        "no_letters": col("script") == "none",
        "byte_fallback": col("byte_fallback_share")
        > get_script_limit("max_byte_fallback_share"),
        "chars_per_token": ~in_script_range | is_fragmented,
        "token_entropy": (col("token_entropy") < rules.min_token_entropy)
        | is_low_entropy,
    }


class TextProfiler:
    """Computes quality metrics for blocks of texts. Words are split on ASCII whitespace.

    - `word_chars`, `n_symbols`: code points in words, and how many of them are one of `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by 5-grams that occur more than once in the text.
    - `script`: the most common script among words' first letters; ties follow `SCRIPTS` order.
    - `chars_per_token`, `n_tokens`: computed with the multilingual byte-level BPE vocabulary.
    - `byte_fallback_share`: the fraction of SentencePiece tokens that are raw bytes.
    - `token_entropy`: Shannon entropy in bits. It increases with text length.
    - `collision_entropy`: order-2 Renyi entropy. Nearly length-independent, so one threshold fits.

    Every word is tokenised with one leading space, so formatting does not affect tokenisation and
    each distinct word in a block is tokenised only once.
    """

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        self._bytes = tiktoken.Encoding(
            "bytes",
            pat_str=vocabularies.SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._is_fallback = np.array(
            self._pieces.is_byte(list(range(len(self._pieces))))
        )
        letter_pattern = "|".join(f"({pattern})" for pattern in SCRIPT_LETTERS.values())
        self._first_letter = regex.compile(rf"{letter_pattern}|(\Z)").search

    def measure(self, texts: pa.Array) -> dict[str, Sequence]:
        data, offsets = arrays.flatten_bytes(texts)
        words = arrays.Words.split(texts, arrays.NOT_BLANK)
        vocab, codes = words.distinct()
        vocab = [word.decode(errors="replace") for word in vocab]

        def sum_per_text(word_values: Sequence[int]) -> np.ndarray:
            return arrays.segment_sums(
                np.asarray(word_values, np.int64)[codes], words.offsets
            )

        ids_type = pa.list_(pa.int32())
        tokens = pa.array(
            [self._bytes.encode_ordinary(" " + word) for word in vocab], ids_type
        )
        tokens = arrays.concat_lists(tokens, codes, words.offsets)
        pieces = pa.array(self._pieces.encode(vocab, num_threads=1), ids_type)
        piece_offsets = pieces.offsets.to_numpy()
        fallbacks = arrays.segment_counts(
            self._is_fallback[pieces.values.to_numpy()], piece_offsets
        )
        word_chars = sum_per_text(list(map(len, vocab)))
        n_tokens = np.diff(tokens.offsets.to_numpy())
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": arrays.segment_counts(
                arrays.byte_flags(data, SYMBOLS), offsets
            ),
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
            "n_repeat_words": _count_repeated_words(words, codes),
            "script": self._scripts(vocab, codes, words.offsets),
            "n_tokens": n_tokens,
            "chars_per_token": _ratio(word_chars + words.counts, n_tokens),
            "byte_fallback_share": _ratio(
                sum_per_text(fallbacks), sum_per_text(np.diff(piece_offsets))
            ),
            **_entropies(tokens),
        }

    def _scripts(
        self, vocab: list[str], codes: np.ndarray, offsets: np.ndarray
    ) -> list[str]:
        script_ids = np.array(
            [self._first_letter(word).lastindex - 1 for word in vocab], np.int64
        )
        bin_ids = arrays.segment_ids(offsets) * len(SCRIPTS) + script_ids[codes]
        counts = np.bincount(bin_ids, minlength=(len(offsets) - 1) * len(SCRIPTS))
        counts = counts.reshape(-1, len(SCRIPTS))[:, :-1]
        return [
            SCRIPTS[i] for i in np.where(counts.any(axis=1), counts.argmax(axis=1), -1)
        ]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    return pa.array(numerator / np.maximum(denominator, 1), mask=denominator == 0)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: arrays.Words, codes: np.ndarray) -> np.ndarray:
    starts, _ = words.windows(REPEAT_WIDTH)
    word_hashes = arrays.mix64(
        (arrays.segment_ids(words.offsets) << 32 | codes).astype(np.uint64)
    )
    ngram_hashes = arrays.window_hashes(word_hashes, REPEAT_WIDTH)[starts]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate((duplicates, duplicates + 1))]]
    covered = np.zeros(len(codes), np.bool_)
    for offset in range(REPEAT_WIDTH):
        covered[repeated_starts + offset] = True
    return arrays.segment_counts(covered, words.offsets)


def _entropies(tokens: pa.ListArray) -> dict[str, pa.Array]:
    offsets = tokens.offsets.to_numpy()
    keys = np.sort(arrays.segment_ids(offsets) << 32 | tokens.values.to_numpy())
    runs = arrays.run_offsets(keys)
    text_ids = keys[runs[:-1]] >> 32
    counts = np.diff(runs)
    totals = np.diff(offsets).astype(float)
    surprisal = np.bincount(
        text_ids, counts * np.log2(totals[text_ids] / counts), len(totals)
    )
    equal_pairs = np.bincount(text_ids, counts * (counts - 1.0), len(totals))
    # Add-one smoothing keeps the entropy finite when all tokens in a text are distinct.
    collision_entropy = np.log2((totals * (totals - 1) + 1) / (equal_pairs + 1))
    return {
        "token_entropy": _ratio(surprisal, totals),
        "collision_entropy": pa.array(collision_entropy, mask=totals == 0),
    }
