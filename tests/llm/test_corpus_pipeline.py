import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    apply_random_edits,
    random_text,
    table,
)

ITEM = random_text("item", 25)
PASSAGE = random_text("passage", 51)
ORIGINAL = random_text("original", 300)
CLEAN_DOCUMENTS = [(doc_id, random_text(doc_id, 200)) for doc_id in range(20, 40)] + [
    (40, random_text(40, 30_000))
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    # Synthetic documents, each targeting one stage.
    rows = [
        (1, "too short"),
        (2, random_text("menu", 300).replace(" ", " | ")),
        (3, None),
        *[
            (4, ORIGINAL),
            (4, ORIGINAL),
            (5, ORIGINAL),
            (6, apply_random_edits(ORIGINAL, 0, 2)),
        ],
        (7, f"{random_text(7, 200)} (é{PASSAGE}é)"),
        (8, f"{random_text(8, 200)} [ĩ{PASSAGE}è]"),
        (9, f"{random_text(9, 200)} {ITEM}"),
        *CLEAN_DOCUMENTS,
    ]
    make_documents_df(spark, rows).write.parquet(str(path / "documents.parquet"))
    benchmark_df = table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_applies_all_stages_and_preserves_clean_documents(spark, folder):
    expected_docs = [
        (4, ORIGINAL),
        (7, f"{random_text(7, 200)} ()"),
        (8, f"{random_text(8, 200)} []"),
        *CLEAN_DOCUMENTS,
    ]
    expected = Counter(
        (i, hashlib.sha256(text.encode()).hexdigest()) for i, text in expected_docs
    )
    assert (
        row_multiset(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256")
        == expected
    )


TWICE = (3, random_text(3, 100))
UNNAMED = (None, random_text(4, 100))
BLANK = [(1, None), (2, ""), (2, "")]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [TWICE, TWICE, UNNAMED]),
        ("near_duplicates", [*BLANK, TWICE, UNNAMED]),
        ("repeated_passages", [*BLANK, UNNAMED]),
        ("decontamination", [*BLANK, TWICE, TWICE, UNNAMED]),
    ],
)
def test_cleaning_stage_preserves_schema_and_handles_edge_cases(
    spark, folder, name, expected
):
    docs = make_documents_df(spark, [*BLANK, TWICE, TWICE, UNNAMED])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert row_multiset(result_df, "*") == row_multiset(
        make_documents_df(spark, expected), "*"
    )


def test_all_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), folder).collect() == []
