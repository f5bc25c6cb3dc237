"""Test the built-in queries on the sample tables against SQL or Python reference implementations."""

import base64
import hashlib
import html
import os
import re
import struct

import duckdb
import pytest
import tiktoken

from candlemill.llm import queries, statements, vocabularies
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    repeated_passages,
    remove_repeated_spans,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "labels"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        yield connection


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["byte_balanced_shards", "near_duplicates", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, folder, database, name):
    expected = database.sql(getattr(statements, name.upper())).to_arrow_table()
    assert_same_rows(
        getattr(queries, name)(spark, folder).select(expected.column_names), expected
    )


def test_quality_predictions_agree_with_held_out_labels(spark, folder):
    classified_df = queries.fertility_quality(spark, folder).filter("NOT base_failed")
    counts = row_multiset(
        classified_df.join(queries.read(spark, folder, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, True] <= 0.2 * counts[0, False]


def test_url_list_rules_take_precedence_over_mined_rules(spark, folder, database):
    classified_rows = queries.url_verdicts(spark, folder).collect()
    assert len(classified_rows) == len(database.table("pages"))
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_LIST}
    for row in classified_rows:
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.mined_rule else "allow"
        )


def test_main_text_matches_article_element(spark, folder, database):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        i: extract_article_text(page)
        for i, _, page in database.table("pages").fetchall()
    }
    assert (
        dict(queries.main_text(spark, folder).select("page_id", "text").collect())
        == expected
    )


def test_repeated_spans(spark, folder, database):
    ids, texts = zip(
        *database.sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for doc_id, text, (spans, deduped) in zip(
            ids, texts, remove_repeated_spans(texts, 400)
        )
    ]
    expected = [
        (*row, n) for row, (_, n) in zip(expected, repeated_passages(texts, 51))
    ]
    assert sorted(queries.repeated_spans(spark, folder).collect()) == expected


def test_shared_passage_over_50_short_words_is_reported_but_not_removed(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        f"four {at_limit} five",
        f"six {at_limit}",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts))).select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(queries.repeated_spans(spark, str(tmp_path)).collect()) == [
        (doc_id, len(text), 0, 0, sha256(text.encode()), n_words)
        for doc_id, (text, n_words) in enumerate(zip(texts, [51, 51, 0, 0]))
    ]


def test_license_scan_labels_license_notices(spark, folder, database):
    labels = dict(
        queries.license_scan(spark, folder).select("doc_id", "labels").collect()
    )
    for doc_id, text in database.sql("SELECT doc_id, text FROM documents").fetchall():
        assert ("mit" in labels[doc_id].split(",")) == ("MIT License" in text)
        assert ("all-rights-reserved" in labels[doc_id]) == (
            "All rights reserved" in text
        )


def test_warc_round_trip(spark, folder, database):
    pages = database.sql(
        "SELECT page_id, encode(html), max(page_id) OVER (PARTITION BY html) FROM pages"
    )
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None, None)
            if page_id == original_id
            else ("revisit", original_id, None)
        )
        for page_id, payload, original_id in sorted(pages.fetchall())
    ]
    assert sorted(queries.warc_round_trip(spark, folder).collect()) == expected


def test_bpe_round_trip(spark, folder, database):
    ranks = vocabularies.read_ranks(
        vocabularies.tokenizer_file(vocabularies.MULTILINGUAL_RANKS)
    )
    pattern = vocabularies.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in database.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall():
        token_ids = encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append((doc_id, len(token_ids), sha256(packed), sha256(text.encode())))
    assert sorted(queries.bpe_round_trip(spark, folder).collect()) == expected
