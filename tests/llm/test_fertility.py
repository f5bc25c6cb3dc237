import math
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from candlemill.llm import vocabularies
from candlemill.llm.fertility import evaluate_quality
from tests.llm.support import (
    row_multiset,
    split_on_whitespace,
    make_documents_df,
    random_text,
    table,
    windows,
    with_edge_case_rows,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic sentences in several scripts.
NON_ENGLISH_TEXTS = {
    "ru": "Вчера вечером мы гуляли по старому городу и говорили о том, как быстро идёт время.",
    "el": "Χθες το βράδυ περπατήσαμε στην παλιά πόλη και μιλήσαμε για τον χρόνο που περνά.",
    "ko": "어제 저녁 우리는 오래된 도시를 한참 동안 걸으며 시간이 얼마나 빨리 가는지 이야기를 나누었다.",
    None: "Last night we walked through the old town for hours and talked about how time passes.",
}


def expected_base_metrics(text):
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(windows(words, 5))
    repeat_starts = [
        start for start, window in enumerate(windows(words, 5)) if counts[window] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_python_reference(spark):
    wrap_with_repeat = "a b c d e {} a b c d e".format
    texts = [
        random_text(1, 9),
        random_text(2, 10),
        wrap_with_repeat(random_text(3, 40)),
        wrap_with_repeat(random_text(4, 39)),
        "<a> & #1 | 5%",
    ]
    rows = with_edge_case_rows(
        [*texts, random_text(5, 50_000), "a b c", "d e a b c d e"]
    )
    evaluated_df = evaluate_quality(make_documents_df(spark, rows))
    assert row_multiset(evaluated_df, "doc_id", *BASE_COLUMNS) == Counter(
        (i, *expected_base_metrics(text)) for i, text in rows
    )
    assert evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert set(
        row_multiset(evaluated_df.filter("n_words = 0"), "chars_per_token", "script")
    ) == {(None, "none")}


def test_fertility_metrics_match_tokenizers_on_full_text(spark):
    text = (
        f"{NON_ENGLISH_TEXTS[None]} 😀 {NON_ENGLISH_TEXTS['ko']} {random_text(1, 50)}"
    )
    ranks = vocabularies.read_ranks(
        vocabularies.tokenizer_file(vocabularies.MULTILINGUAL_RANKS)
    )
    ids = tiktoken.Encoding(
        "test",
        pat_str=vocabularies.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary(" " + text)
    model_path = str(vocabularies.tokenizer_file(vocabularies.PIECE_MODEL))
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    fallback_mask = processor.is_byte(processor.encode(text))
    entropy = sum(n / len(ids) * math.log2(len(ids) / n) for n in Counter(ids).values())

    (row,) = evaluate_quality(make_documents_df(spark, [(1, text)])).collect()
    assert row.chars_per_token == pytest.approx((len(text) + 1) / len(ids))
    assert (
        0
        < row.byte_fallback_share
        == pytest.approx(sum(fallback_mask) / len(fallback_mask))
    )
    assert row.token_entropy == pytest.approx(entropy)


def test_thresholds_reject_noise_and_keep_prose_in_any_script(spark):
    rng = random.Random(0)

    def make_noise(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(200))

    # Deliberately corrupted synthetic texts, keyed by expected rejection reason.
    corrupted_texts = {
        "token_entropy": random_text("menu", 300).replace(" ", " | "),
        "chars_per_token": make_noise("bcdfghjkqvwxzBCDFQXZ"),
        "byte_fallback": make_noise("a😀🙈🦊🧪"),
        "no_letters": make_noise("0123456789"),
    }
    rows = [(None, random_text(seed, 15 + seed), "en") for seed in range(300)]
    rows += [(None, text, language) for language, text in NON_ENGLISH_TEXTS.items()]
    rows += [(reason, text, "en") for reason, text in corrupted_texts.items()]
    docs = table(spark, rows, "expected string, text string, lang string")
    evaluated_df = evaluate_quality(docs, keep=["expected"])
    assert row_multiset(evaluated_df, "expected", "reason", "kept") == Counter(
        (r, r, not r) for r, _, _ in rows
    )


def test_rare_script_must_meet_main_thresholds_of_its_language(spark):
    rng = random.Random(0)

    def make_noise(first_code_point):
        letters = [chr(first_code_point + offset) for offset in range(24)]
        return " ".join("".join(rng.choices(letters, k=6)) for _ in range(200))

    rows = [
        (None, random_text(seed, 50), language)
        for seed in range(60)
        for language in ("en", None)
    ]
    rows += [(None, NON_ENGLISH_TEXTS["el"], language) for language in ("el", None)]
    # Synthetic texts of random Ethiopic and Greek letters.
    rows += [
        ("byte_fallback", make_noise(0x1200), "en"),
        ("chars_per_token", make_noise(0x3B1), "en"),
    ]
    docs = table(spark, rows, "expected string, text string, lang string")
    evaluated_df = evaluate_quality(docs, keep=["expected"])
    assert row_multiset(evaluated_df, "expected", "reason", "kept") == Counter(
        (r, r, not r) for r, _, _ in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
