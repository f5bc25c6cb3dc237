from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.license_texts import PHRASES, TEMPLATES
from candlemill.llm.licenses import (
    LicenseCatalogue,
    LicenseScanner,
    SuffixAutomaton,
    scan_licenses,
)
from tests.llm.support import (
    alphanumeric_words,
    row_multiset,
    make_documents_df,
    random_text,
    windows,
    with_edge_case_rows,
)

MIT = TEMPLATES[0][1]


@pytest.fixture(scope="module")
def spans():
    scanner = LicenseScanner(LicenseCatalogue())
    return lambda text: scanner.scan(pa.array([text]))["spans"][0]


def expected_base_matches(text):
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for label, phrase in PHRASES
        for phrase_words in [alphanumeric_words(phrase)]
        for start, window in enumerate(windows(words, len(phrase_words)))
        if window == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_mentions_match_brute_force_search(spark):
    texts = [
        "MIT_license, cc cc BY by; Apache\nLicense cc-by-nc, the GNU General Public License",
        "ends with mit",
        "license begins, submit license, mit licensé, gnu general public, the mit licenses",
        f"{random_text(1, 60_000)} apache license",
        *(text for _, text in TEMPLATES),
    ]
    rows = with_edge_case_rows(texts)
    result_df = scan_licenses(make_documents_df(spark, rows))
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    assert row_multiset(result_df, *columns) == Counter(
        (i, *expected_base_matches(text)) for i, text in rows
    )
    for row in result_df.collect():
        labels = {match.label for match in row.mentions + row.spans}
        assert row.labels == ",".join(sorted(labels))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.spans)
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_each_template_matches_only_its_own_label(spans):
    for label, text in TEMPLATES:
        last_word = 29 + len(alphanumeric_words(text))
        assert spans(f"{random_text(1, 30)} {text} {random_text(2, 30)}") == [
            (label, 30, last_word, 1.0)
        ]


def test_matches_are_chained_across_edits(spans):
    edited_text = MIT.replace("any person", "Example Ltd and staff").replace(
        "sublicense, ", ""
    )
    ((label, first_word, last_word, coverage),) = spans(
        edited_text.replace("substantial", "large")
    )
    assert (label, first_word, last_word) == (
        "mit",
        0,
        len(alphanumeric_words(edited_text)) - 1,
    )
    assert 0.9 < coverage < 1


@pytest.mark.parametrize(
    "label, n_words", [("mit", 20), ("mit", 43), ("bsd", 20), ("bsd", 33)]
)
def test_long_template_excerpt_reports_partial_coverage(spans, label, n_words):
    words = alphanumeric_words(next(text for name, text in TEMPLATES if name == label))
    text = (
        f"{random_text(1, 30)} {' '.join(words[5 : 5 + n_words])} {random_text(2, 30)}"
    )
    assert spans(text) == [(label, 30, 29 + n_words, n_words / len(words))]


def test_scattered_or_reordered_fragments_produce_no_spans(spans):
    words = MIT.split()
    fragments = [
        " ".join(words[start : start + 8]) for start in range(0, len(words), 8)
    ]
    assert spans(f" {random_text(1, 40)} ".join(fragments)) == []
    assert spans(" ".join(reversed(fragments))) == []


TOKENS = st.lists(st.integers(0, 3), max_size=25)


@given(st.lists(TOKENS, max_size=4), TOKENS)
@settings(deadline=None)
def test_matching_statistics_return_longest_match_lengths(sequences, text):
    def longest_match_length(stop):
        lengths = range(1, stop + 1)
        match_lengths = (
            n
            for n in lengths
            if any(text[stop - n : stop] in windows(s, n) for s in sequences)
        )
        return max(match_lengths, default=0)

    actual = SuffixAutomaton(sequences).matching_statistics(range(len(text)), text)
    assert [length for _, _, length in actual] == [
        longest_match_length(i + 1) for i in range(len(text))
    ]
