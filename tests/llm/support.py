"""Small test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql.types import StructType

from candlemill.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = "row digest text_id size kept n_words words spans label ids key salt id group".split()
SYLLABLES = (
    "an ar be con de en er for ge in is la le ment ne on or per ra re sta te ter tion"
).split()

# All texts in these tests are synthetic.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One two",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ straße",
    "nul\x00byte and\u00a0no\u2028break\x85here\x1f",
    "日本語のテキスト 😀😀😀 e\u0301",
    "a" * 3000,
    "again " * 700,
    "line one\nline one\n\n \n \nline one \r\nline one",
]


def random_text(seed, n_words):
    """Generate random pseudo-words. Texts from different seeds rarely share a 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Return `text` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = random_text(
            rng.random(), rng.randint(0, 1)
        ).split()
    return " ".join(words)


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, StructType.fromDDL(schema)).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    full_rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def with_edge_case_rows(texts):
    """Return (doc_id, text) rows, adding edge-case texts, a duplicate, a reused id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, random_text("same id", 90)),
        (None, random_text("no id", 90)),
        (None, None),
    ]


def row_multiset(df, *columns):
    """Collect the selected columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(sequence, width):
    return [sequence[i : i + width] for i in range(len(sequence) - width + 1)]


def shingle_set(text, width=5):
    words = tuple(split_on_whitespace(lower(text)))
    return set(windows(words, width)) or ({words} if words else set())


def meets_jaccard_threshold(left, right, threshold_pct=80):
    return bool(left and right) and 100 * len(left & right) >= threshold_pct * len(
        left | right
    )


def groups_of(texts, threshold_pct=80, width=5):
    """Return each text's connected component of near duplicates, as a set of indices."""
    shingle_sets = [shingle_set(text, width) for text in texts]
    components = [{i} for i in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if b not in components[a] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold_pct
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    return components


def remove_repeated_spans(texts, length):
    """For each text, yield the byte spans covered by repeated windows and the remaining bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(window for data in texts for window in windows(data, length))
    for data in texts:
        mask = bytearray(len(data))
        for i, window in enumerate(windows(data, length)):
            if counts[window] > 1:
                mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def repeated_passages(texts, width):
    """For each text, yield the word spans covered by repeated n-grams and their total length."""
    texts = [tuple(split_on_whitespace(text)) for text in texts]
    counts = Counter(window for words in texts for window in windows(words, width))
    for words in texts:
        mask = bytearray(len(words))
        for i, window in enumerate(windows(words, width)):
            if counts[window] > 1:
                mask[i : i + width] = b"\1" * width
        yield tuple(match.span() for match in re.finditer(b"\1+", mask)), sum(mask)
