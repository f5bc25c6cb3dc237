import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import arrays, jaccard_join, shingles
from candlemill.llm.components import connected_components
from candlemill.llm.jaccard_join import (
    link_counts,
    near_duplicate_groups,
    similar_pairs,
)
from candlemill.llm.scratch import scratch
from candlemill.llm.set_skipping import JaccardThreshold, Tile
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    apply_random_edits,
    groups_of,
    meets_jaccard_threshold,
    random_text,
    shingle_set,
    table,
    with_edge_case_rows,
)


def make_near_duplicates():
    """Build text groups that straddle the threshold, plus a chain whose ends match only transitively."""
    texts = [
        apply_random_edits(random_text(base, 150), seed, seed % 6)
        for base in range(3)
        for seed in range(25)
    ]
    words = random_text("chain", 300).split()
    return texts + [" ".join(words[start : start + 104]) for start in range(0, 190, 10)]


def assert_matches_brute_force(spark, rows, percent=80, width=5):
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), JaccardThreshold(percent), width
    )
    expected = Counter()
    for (doc_id, text), group in zip(
        rows, groups_of([text for _, text in rows], percent, width)
    ):
        min_doc_id = min(
            (rows[idx][0] for idx in group if rows[idx][0] is not None), default=None
        )
        duplicate_ids = [
            i for i, other in rows if (other or "") == (text or "") and i is not None
        ]
        n_shingles = len(shingle_set(text, width))
        expected[
            doc_id, n_shingles, min_doc_id, len(group), min(duplicate_ids, default=None)
        ] += 1
    assert row_multiset(groups_df, "*") == expected


def test_groups_match_all_pairs_comparison(spark):
    tie = random_text("tie", 104).split()
    miss = random_text("miss", 104).split()
    long_text = random_text("long", 40_000)
    texts = [*make_near_duplicates(), *map(" ".join, (tie, tie[:84], miss, miss[:83]))]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 50),
        "ONE\ttwo",
        "école İstanbul ΣΊΣΥΦΟΣ straße",
        "",
        " ",
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts))


def test_second_pass_finds_pairs_missed_by_first_pass(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_TOKENS", 300)
    monkeypatch.setattr(shingles, "BUCKET_TEXT_BYTES", 500)
    monkeypatch.setattr(shingles, "COUNTED_BLOCK_BYTES", 1000)
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(3, 9)))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), percent=65, width=1)


def test_similar_pairs_lists_each_distinct_text_pair_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_TOKENS", 2000)
    texts = make_near_duplicates()
    shingle_sets = {texts.index(text): shingle_set(text) for text in texts}
    expected = Counter(
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    )
    assert (
        row_multiset(
            similar_pairs(make_documents_df(spark, list(enumerate(texts)))), "*"
        )
        == expected
    )


def test_link_counts_include_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_TOKENS", 2000)
    rows = with_edge_case_rows(make_near_duplicates())
    shingle_sets = [shingle_set(text) for _, text in rows]
    counts = [
        sum(meets_jaccard_threshold(a, b) for b in shingle_sets) - bool(a)
        for a in shingle_sets
    ]
    expected = Counter(zip((doc_id for doc_id, _ in rows), counts))
    assert row_multiset(link_counts(make_documents_df(spark, rows)), "*") == expected


def test_large_group_cells_are_compared_with_outliers_but_not_each_other(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CELL_TOKENS", 10_000)
    base = random_text("base", 150)
    tile_rows = []
    tiles_by_prefix = jaccard_join._tiles_by_prefix

    def spy_tiles_by_prefix(*args):
        members_df = tiles_by_prefix(*args)
        tile_rows.extend(members_df.collect())
        return members_df

    monkeypatch.setattr(jaccard_join, "_tiles_by_prefix", spy_tiles_by_prefix)
    texts = [apply_random_edits(base, seed, 1) for seed in range(300)]
    texts += [apply_random_edits(base, seed, 4) for seed in range(1000, 1040)]
    assert_matches_brute_force(spark, list(enumerate(texts)))
    ((largest_group_label, _),) = Counter(row.label for row in tile_rows).most_common(1)
    group_cells = {row.cell for row in tile_rows if row.label == largest_group_label}
    assert len(group_cells) > 1
    assert not any(group_cells.issuperset(row.tile) for row in tile_rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(12), 12)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 700)), (50, 50)]
    with scratch(spark, "components") as store:
        components_df = connected_components(
            table(spark, edges, "a long, b long"), store
        )
        expected = dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
            [*range(101, 700), 999], 100
        )
        assert row_multiset(components_df, "node", "root") == Counter(expected.items())


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), st.integers(1, 100)
)
@settings(deadline=None, max_examples=300)
def test_tile_skipping_finds_all_similar_pairs(token_sets, percent):
    token_sets = sorted(token_sets, key=len)
    sizes = np.array(list(map(len, token_sets)))
    tokens = np.concatenate(list(map(sorted, token_sets)))
    tile = Tile(
        tokens, arrays.lengths_to_offsets(sizes), sizes, JaccardThreshold(percent)
    )
    actual = [
        (match_idx, probe_idx, overlap)
        for probe_idx, match_indices, overlaps in tile.answers(
            np.arange(len(token_sets))
        )
        for match_idx, overlap in zip(match_indices, overlaps)
    ]
    assert sorted(actual) == [
        (a, b, len(token_sets[a] & token_sets[b]))
        for a, b in combinations(range(len(token_sets)), 2)
        if meets_jaccard_threshold(token_sets[a], token_sets[b], percent)
    ]
