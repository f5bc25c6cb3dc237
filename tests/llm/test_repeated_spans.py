import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import arrays, repeated_spans
from candlemill.llm.prefix_free import (
    ParsingConfig,
    find_repeated_windows,
    suffix_ranks,
)
from candlemill.llm.repeated_spans import remove_repeats
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    random_text,
    repeated_passages,
    windows,
    with_edge_case_rows,
    remove_repeated_spans,
)


def assert_matches_brute_force(spark, rows, config):
    result = remove_repeats(make_documents_df(spark, rows), config).collect()
    assert all(row.n_bytes == row.n_removed + len(row.kept) for row in result)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )
    expected = remove_repeated_spans([text for _, text in rows], config.length)
    assert actual == Counter(
        (doc_id, *removal) for (doc_id, _), removal in zip(rows, expected)
    )


def test_span_removal_matches_brute_force(spark):
    passage = random_text("passage", 150)
    base = random_text("base", 900)
    texts = [
        random_text("twice", 200),
        base,
        base,
        *(apply_random_edits(base, seed, 6) for seed in range(8)),
    ]
    texts += [
        f"{random_text(seed, 40)} {passage} {random_text(seed + 50, 40)}"
        for seed in range(12)
    ]
    texts += [
        f"{random_text('own', 100)} between {random_text('own', 100)}",
        "é" * 199 + "x",
        "é" * 201,
    ]
    texts += [
        random_text("long", 30_000) + passage,
        "ab" * 2000,
        "ab" * 200,
        "ba" * 199,
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), ParsingConfig())


def test_repeats_require_full_window_and_do_not_cross_document_boundaries(spark):
    texts = []
    for size in (399, 400, 401):
        for seed in range(10):
            shared = random_text(f"{size} {seed}", 120)[:size]
            texts += [
                f"{random_text(seed, 9)}<{shared}>{random_text(seed, 9)}",
                f"({shared})",
            ]
    full_text = random_text("split", 120)[:600]
    texts += [full_text, full_text[:300], full_text[300:]]
    assert_matches_brute_force(spark, list(enumerate(texts)), ParsingConfig())


@pytest.mark.parametrize("crowded", [1, 6, 10_000])
def test_hot_keys_and_small_blocks_do_not_change_results(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED_STRETCHES", crowded)
    monkeypatch.setattr(repeated_spans, "BUCKET_STRETCHES", 200)
    monkeypatch.setattr(repeated_spans, "HASHED_WINDOWS", 97)
    rng = random.Random(crowded)
    texts = [
        "".join(rng.choices(["aaaa", "ab", "bbb"], k=rng.randint(1, 90)))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts), ParsingConfig(length=24, modulus=9)
    )


@pytest.mark.parametrize(("width", "crowded"), [(51, 10_000), (51, 1), (3, 6)])
def test_passages_match_brute_force_and_do_not_affect_span_removal(
    spark, monkeypatch, width, crowded
):
    monkeypatch.setattr(repeated_spans, "CROWDED_STRETCHES", crowded)
    base = random_text("base", 400)
    words = random_text("split", 80).split()
    texts = [
        random_text("twice", 60),
        base,
        *(apply_random_edits(base, seed, 6) for seed in range(6)),
    ]
    for size in (width - 1, width, width + 1):
        shared = random_text(f"shared {size}", size)
        texts += [f"< {shared} >", shared.replace(" ", " \n\t"), shared.upper()]
    texts += [
        f"{random_text('left', width)} {seed} {random_text('right', width)}"
        for seed in range(40)
    ]
    texts += [" ".join(part) for part in (words, words[:40], words[40:])]
    rows = with_edge_case_rows(
        [*texts, f"{random_text('own', width)} between {random_text('own', width)}"]
    )
    ids, texts = zip(*rows)

    result = remove_repeats(
        make_documents_df(spark, rows), passage_words=width
    ).collect()
    removals = ((tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result)
    passages = (
        (tuple(map(tuple, row.passages)), row.n_passage_words) for row in result
    )
    actual = Counter(zip((row.doc_id for row in result), removals, passages))
    assert actual == Counter(
        zip(ids, remove_repeated_spans(texts, 400), repeated_passages(texts, width))
    )


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_empty_or_blank_input_has_no_passages(spark, texts):
    result_df = remove_repeats(
        make_documents_df(spark, list(enumerate(texts))), passage_words=51
    )
    assert result_df.select("passages", "n_passage_words").collect() == [([], 0)] * len(
        texts
    )


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    shared = random_text("shared", 100)
    docs_df = make_documents_df(spark, [(1, f"xé{shared}éx"), (2, f"yĩ{shared}èy")])
    result = remove_repeats(docs_df, whole_characters=True).collect()
    assert sorted(bytes(row.kept) for row in result) == [b"xx", b"yy"]


def test_long_run_of_identical_bytes_produces_one_span(spark):
    (row,) = remove_repeats(
        make_documents_df(spark, [(1, "<" + "a" * 1_000_000 + ">")])
    ).collect()
    assert (row.spans, row.kept) == ([(1, 1_000_001)], b"<>")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=70), min_size=1
    )
)
@settings(deadline=None)
def test_suffix_ranks_follow_lexicographic_order(strings):
    ranks = suffix_ranks(
        np.concatenate(strings), arrays.lengths_to_offsets(list(map(len, strings)))
    )
    suffixes = [
        tuple(string[start:]) for string in strings for start in range(len(string))
    ]
    expected_ranks = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)))}
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        expected_ranks[suffix] for suffix in suffixes
    ]


@given(
    st.lists(st.sampled_from([b"aaaaa", b"ab", b"\0\0\0"]), min_size=10),
    st.integers(2, 30),
)
@settings(deadline=None)
def test_adjacent_suffix_comparison_finds_all_repeated_windows(parts, modulus):
    text = b"".join(parts)
    config = ParsingConfig(length=18, modulus=modulus)
    data = np.frombuffer(text, np.uint8)
    anchors = config.anchors(data)
    runs = arrays.run_offsets(anchors)
    contexts = arrays.copy_byte_ranges(data, runs[:-1], runs[1:] + config.length - 1)
    is_repeated = find_repeated_windows(
        contexts, anchors[runs[:-1]] - runs[:-1], config
    )
    counts = Counter(windows(text, config.length))
    assert is_repeated.tolist() == [
        counts[window] > 1 for window in windows(text, config.length)
    ]
