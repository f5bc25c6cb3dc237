import random
import re
from collections import Counter

import pytest

from candlemill.llm import frames
from candlemill.llm.phrase_index import SearchConfig, build_index, find_contamination
from candlemill.llm.scratch import stored
from tests.llm.support import (
    alphanumeric_words,
    row_multiset,
    make_documents_df,
    get_executed_plan,
    random_text,
    table,
    windows,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_search(text, items, width):
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        terms = alphanumeric_words(item_text)
        size = min(width, len(terms))
        item_windows = windows(terms, size) if terms else []
        for start, window in enumerate(windows(words, size)):
            if window in item_windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(hit_positions),
    )


def assert_matches_brute_force(spark, rows, items, config):
    result_df = find_contamination(
        make_documents_df(spark, rows), table(spark, items, ITEMS_SCHEMA), config
    )
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_df.collect()
    ) == Counter(
        (i, *brute_force_search(text, items, config.window)) for i, text in rows
    )


def test_hits_match_brute_force_search(spark):
    item_text = random_text("item", 30)
    words = item_text.split()
    items = [
        (9, item_text),
        (10, item_text),
        (9, item_text),
        (2, "One, two!"),
        (3, None),
        (4, "..."),
    ]
    items += [(5, "ÉCOLE"), (8, "σίσυφοσ")]
    items += [
        (None, random_text("unnamed", 12)),
        (6, "again " * 12),
        (7, "word never seen"),
    ]
    texts = [
        f"{random_text(1, 20)} {item_text} {random_text(2, 20)} {item_text}",
        "-".join(words[5:15]).upper(),
        " ".join(words[:9] + ["gap"] + words[9:18]),
        " ".join(reversed(words)),
        f"{random_text(3, 40_000)} {random_text('unnamed', 12)}",
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), items, SearchConfig())


@pytest.mark.parametrize("n_lists", [1, 3])
def test_common_terms_match_brute_force_without_broadcast(spark, monkeypatch, n_lists):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rng = random.Random(n_lists)
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randint(0, 60)))) for i in range(40)]
    items = [(i, " ".join(rng.choices("abcd", k=2 + i))) for i in range(12)]
    assert_matches_brute_force(
        spark, rows, items, SearchConfig(window=5, n_lists=n_lists)
    )


def test_stored_index_supports_proximity_search_without_python_udfs(spark):
    texts = ["so red green blue pink", "red green or blue pink", "red blue green pink"]
    texts += ["red green a b c d blue pink", "green blue pink"]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    items_df = table(spark, [(1, "red green blue pink")], ITEMS_SCHEMA)
    result_df = find_contamination(
        docs_df, items_df, SearchConfig(slack=1), stored(build_index(docs_df), "index")
    )
    matches = {
        row.doc_id: [(m.start, m.exact) for m in row.matches]
        for row in result_df.collect()
    }
    assert matches == {0: [(1, True)], 1: [(0, False)], 2: [(0, False)], 3: [], 4: []}
    assert not re.search(
        "Python|Pandas|Arrow",
        get_executed_plan(result_df) + get_executed_plan(build_index(docs_df)),
    )


def test_filter_on_contaminated_tokenizes_long_text_only_once(spark):
    docs_df = make_documents_df(
        spark, [(1, "one two three " * 30_000), (2, "three two one")]
    )
    result_df = find_contamination(
        docs_df, table(spark, [(1, "one two three")], ITEMS_SCHEMA)
    )
    assert row_multiset(result_df.where("NOT contaminated"), "doc_id") == {(2,): 1}


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    items_df = table(spark, [(1, "some")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert row_multiset(
        find_contamination(docs_df, items_df.limit(0)), "n_words", "n_hit"
    ) == {(2, 0): 1}
