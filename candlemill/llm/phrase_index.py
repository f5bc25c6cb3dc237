"""Benchmark decontamination with a distributed positional inverted index.

The index stores one posting per word of the corpus. Each window of benchmark words is looked up by
its rarest terms only: their posting lists are shifted by the terms' offsets in the window and
intersected, so postings of common words are never shuffled. The few remaining candidate positions
are verified against the text word by word. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    pack_passthrough,
    column,
    unpack_passthrough,
)
from candlemill.llm.scratch import Store, scratch, stored

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class SearchConfig:
    """Phrase search settings.

    `window` is the number of words per window; a shorter item forms a single window. `n_lists` is
    the number of posting lists to intersect.

    With `slack` 0, a window must match as an exact phrase. Otherwise each word may be up to `slack`
    positions from its expected position, measured relative to the window's rarest word.
    """

    window: int = 10
    slack: int = 0
    n_lists: int = 2


def build_index(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Build (term, text_key, position) postings for all words. Persist to reuse across searches."""
    # Compute the key in a separate select, or Spark would rehash the whole text for each word.
    tokenized = docs.select(
        _text_key(text, doc_id), _extract_words(text).alias("words")
    )
    # An inner explode would add a filter that tokenizes each text two more times.
    words = posexplode_outer("words").alias("position", "word")
    postings = tokenized.select("text_key", words).filter(isnotnull("position"))
    return postings.select(
        ascii_lower(col("word")).alias("term"), "text_key", "position"
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    search: SearchConfig = SearchConfig(),
    index: DataFrame | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `matches` against windows of `items` (item_id, text), plus summary columns.

    Words match `WORD_PATTERN`, with A-Z lowercased. Each match has a `start` position, a `length`,
    its `item_ids` and an `exact` flag. `n_hit` counts how many of the row's `n_words` fall within
    matches, `item_ids` lists the matched items as sorted strings, and `contaminated` is true if
    there is any match. `index` is a persisted `build_index` result for the same documents; if
    omitted, one is built for this search.

    Null or empty texts have no words, in either input. Long texts are not truncated. Ties in term
    frequency go to the earlier term. Items sharing an id count as one, and an item with a null id
    can match but is not listed. Duplicate rows get the same result, and columns not in `keep` are
    dropped. Empty `docs` returns no rows, and empty `items` produces no matches.
    """
    with scratch(docs.sparkSession, "phrase-index") as store:
        index = store(build_index(docs, text, doc_id)) if index is None else index
        windows = store(
            _with_probes(store(_build_windows(items, search)), index, search, store)
        )
        # Deduplicate probes: adjacent windows usually share their rarest terms, so intersect once.
        probes = windows.select("probe").distinct()
        probes = store(probes.withColumn("probe_id", monotonically_increasing_id()))
        windows = broadcast_if_small(windows.join(probes, "probe").drop("probe"))
        start = (col("position") - col("rarest_offset")).alias("start")
        candidates = (
            _intersect(index, probes, search)
            .join(windows, "probe_id")
            .groupBy("text_key")
        )
        candidates = candidates.agg(
            collect_set(struct(start, "terms", "item_ids")).alias("places")
        )
        candidates = stored(candidates, "phrase-places")

    df = docs.select(
        pack_passthrough(keep), column(text).alias("text"), _text_key(text, doc_id)
    )
    df = df.join(candidates, "text_key", "left")
    # Bind words to a lambda variable to tokenize once. A column would be inlined per comparison.
    verified = transform(
        array(_extract_words("text")),
        lambda words: _verify_matches(words, search.slack),
    )
    matches = when(isnotnull("places"), verified[0]).otherwise(array())
    df = df.select(
        "row", size(_extract_words("text")).alias("n_words"), matches.alias("matches")
    )

    def get_positions(match: Column) -> Column:
        last = least(match["start"] + match["length"], col("n_words")) - 1
        return sequence(greatest(match["start"], lit(0)), last)

    summary = {
        "n_words": col("n_words").cast("long"),
        "n_hit": size(
            array_distinct(flatten(transform("matches", get_positions)))
        ).cast("long"),
        "item_ids": sort_array(array_distinct(flatten("matches.item_ids"))),
        "contaminated": size("matches") > 0,
    }
    return unpack_passthrough(df.withColumns(summary), [*summary, "matches"])


def _extract_words(text: str) -> Column:
    return regexp_extract_all(
        coalesce(column(text).cast("string"), lit("")), lit(WORD_PATTERN), 0
    )


def _text_key(text: str, doc_id: str) -> Column:
    """Hash the id and text into a join key.

    Including the id avoids hot keys for duplicate texts. Collisions only add candidates to verify.
    """
    return xxhash64(column(doc_id), column(text)).alias("text_key")


def _build_windows(items: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each distinct window as `terms`, with the ids of the items that contain it."""
    words = transform(_extract_words("text"), ascii_lower)
    df = items.select(col("item_id").cast("string"), words.alias("words"))
    starts = sequence(lit(1), greatest(size("words") - search.window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, search.window))
    df = df.filter(size("words") > 0).select("item_id", explode(windows).alias("terms"))
    return df.groupBy("terms").agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _with_probes(
    windows: DataFrame, index: DataFrame, search: SearchConfig, store: Store
) -> DataFrame:
    """Add a `probe` column holding each window's rarest terms and their offsets from the rarest.

    Windows with a term that is missing from the corpus cannot match and are dropped.
    """
    terms = windows.select(
        "terms", "item_ids", posexplode("terms").alias("offset", "term")
    )
    query_terms = broadcast_if_small(terms.select("term").distinct())
    frequencies = store(
        index.join(query_terms, "term", "left_semi").groupBy("term").count()
    )
    by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
    ranked = terms.join(broadcast_if_small(frequencies), "term").groupBy(
        "terms", "item_ids"
    )
    ranked = ranked.agg(by_frequency.alias("ranked")).filter(
        size("ranked") == size("terms")
    )
    rarest_offset = col("ranked")[0]["offset"]
    probe = transform(
        F.slice("ranked", 1, search.n_lists),
        lambda x: struct(
            x["term"].alias("term"), (x["offset"] - rarest_offset).alias("distance")
        ),
    )
    return ranked.select(
        "terms", "item_ids", rarest_offset.alias("rarest_offset"), probe.alias("probe")
    )


def _intersect(index: DataFrame, probes: DataFrame, search: SearchConfig) -> DataFrame:
    """Return postings of each probe's rarest term where its other terms occur at their offsets."""
    shifts = explode(sequence(lit(-search.slack), lit(search.slack)))

    def get_probe_terms(rank: int) -> DataFrame:
        """Select each probe's term at `rank`. Short probes repeat the last one, a no-op filter."""
        term = col("probe")[least(lit(rank), size("probe") - 1)]
        return probes.select("probe_id", term.alias("step")).select(
            "probe_id", "step.*"
        )

    candidates = index.join(broadcast_if_small(get_probe_terms(0)), "term").drop(
        "term", "distance"
    )
    for rank in range(1, search.n_lists):
        probe_terms = broadcast_if_small(get_probe_terms(rank))
        postings = index.join(probe_terms, "term", "left_semi").withColumn(
            "shift", shifts
        )
        postings = postings.withColumn("at", col("position") + col("shift"))
        candidates = candidates.join(probe_terms, "probe_id")
        candidates = candidates.withColumn("at", col("position") + col("distance"))
        candidates = candidates.join(postings, ["text_key", "at", "term"], "left_semi")
        candidates = candidates.select("text_key", "position", "probe_id")
    return candidates


def _verify_matches(words: Column, slack: int) -> Column:
    """Verify a row's candidate `places` against its `words` and return the sorted matches."""

    def is_match(candidate: Column, slack: int) -> Column:
        def has_term(offset: Column) -> Column:
            expected_pos = candidate["start"] + offset
            return exists(
                sequence(expected_pos - slack, expected_pos + slack),
                lambda pos: ascii_lower(get(words, pos)).eqNullSafe(
                    candidate["terms"][offset]
                ),
            )

        return forall(sequence(lit(0), size(candidate["terms"]) - 1), has_term)

    def to_match(candidate: Column) -> Column:
        return struct(
            candidate["start"].alias("start"),
            size(candidate["terms"]).alias("length"),
            (is_match(candidate, 0) if slack else lit(True)).alias("exact"),
            candidate["item_ids"].alias("item_ids"),
        )

    return sort_array(
        transform(F.filter("places", lambda c: is_match(c, slack)), to_match)
    )
