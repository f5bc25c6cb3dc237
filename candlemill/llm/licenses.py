"""Licence detection using a generalised suffix automaton over the words of all licence texts.

Streaming a text through the automaton gives its matching statistics: for each word, the longest
word sequence that ends there and occurs in some licence. Long matches that appear in the same order
in the text and a template are chained into spans that cover a fraction of that template. This
detects a notice even if names were filled in, lines were rewrapped or words were changed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
)

from candlemill.llm import arrays
from candlemill.llm.frames import pack_passthrough, map_texts, unpack_passthrough, utf8
from candlemill.llm.license_texts import PHRASES, TEMPLATES

ROOT = 0
UNKNOWN = -1
FINDINGS_SCHEMA = (
    "n_words long, mentions array<struct<label: string, word: long>>, "
    "spans array<struct<label: string, first_word: long, last_word: long, coverage: double>>"
)


@dataclass(frozen=True)
class LicenseCatalogue:
    """Phrases and templates to detect, as (label, text) pairs, and their matching thresholds.

    A match has at least `min_match` words, and chained matches are at most `max_gap` words apart. A
    span must cover `min_coverage` of its template and `min_covered` words (or the whole template,
    if shorter). An excerpt covering `min_excerpt` words qualifies regardless of template length.
    """

    phrases: Sequence[tuple[str, str]] = PHRASES
    templates: Sequence[tuple[str, str]] = TEMPLATES
    min_match: int = 3
    max_gap: int = 12
    min_coverage: float = 0.5
    min_covered: int = 8
    min_excerpt: int = 20


def scan_licenses(
    docs: DataFrame,
    catalogue: LicenseCatalogue = LicenseCatalogue(),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's phrase `mentions`, matched template `spans` and summary columns.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased, and their
    positions are zero-based. `n_base`, `first_word`, `last_word` and `base_labels` describe the
    mentions. `labels` also includes span labels, and `score` is the highest span coverage, or 0.

    Null or empty texts have no words or labels. Long texts are not truncated. Overlapping spans are
    resolved by most covered words, then highest coverage, then template order. Duplicate rows get
    the same result, columns not in `keep` are dropped, and empty input returns no rows.
    """
    scanner = LicenseScanner(catalogue)
    df = docs.select(pack_passthrough(keep), utf8(text).alias("text"))
    df = map_texts(df, lambda: scanner.scan, FINDINGS_SCHEMA)

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    summary = {
        "n_base": F.size("mentions").cast("long"),
        "first_word": array_min("mentions.word"),
        "last_word": array_max("mentions.word"),
        "base_labels": format_labels(col("mentions.label")),
        "labels": format_labels(concat("mentions.label", "spans.label")),
        "score": coalesce(array_max("spans.coverage"), lit(0.0)),
    }
    return unpack_passthrough(
        df.withColumns(summary), ["n_words", *summary, "mentions", "spans"]
    )


class SuffixAutomaton:
    """Generalised suffix automaton matching any substring of the non-negative token sequences."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        self.prefix_states: list[list[int]] = []
        last = ROOT
        for i, sequence in enumerate(sequences):
            # A unique separator that occurs in no text stops matches from spanning two sequences.
            last = self._extend(last, UNKNOWN - 1 - i)
            self.prefix_states.append(
                [last := self._extend(last, token) for token in sequence]
            )

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _extend(self, last: int, token: int) -> int:
        new_state = self._add_state({}, ROOT, self.longest[last] + 1)
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state < 0:
            return new_state
        target = self.link[new_state] = self.moves[state][token]
        if self.longest[target] > self.longest[state] + 1:
            transitions = dict(self.moves[target])
            clone = self._add_state(
                transitions, self.link[target], self.longest[state] + 1
            )
            self.link[target] = self.link[new_state] = clone
            while state >= 0 and self.moves[state].get(token) == target:
                self.moves[state][token] = clone
                state = self.link[state]
        return new_state

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last `length` tokens of a substring that leads to `state`."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matching_statistics(
        self, positions: Iterable[int], tokens: Iterable[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest match ending at each token.

        A gap in `positions` resets the current match.
        """
        state, length, next_position = ROOT, 0, 0
        for position, token in zip(positions, tokens):
            if position != next_position:
                state, length = ROOT, 0
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            next_position = position + 1
            yield position, state, length


@dataclass
class Match:
    """A text span from word `first` to `last`, matching `covered` template words up to `end`."""

    template: int
    first: int
    last: int
    end: int
    covered: int


class LicenseScanner:
    """Finds the phrases and templates of a catalogue in batches of texts."""

    def __init__(self, catalogue: LicenseCatalogue):
        self._catalogue = catalogue
        texts = [text for _, text in (*catalogue.templates, *catalogue.phrases)]
        words = arrays.Words.split(
            pa.array(texts, pa.string()), arrays.ALPHANUMERIC, lower=True
        )
        if min(catalogue.min_match, words.counts.min(initial=2)) < 2:
            raise ValueError("phrases, templates and matches need at least two words")
        vocabulary, tokens = words.distinct()
        self._vocabulary = pa.array(vocabulary, pa.large_binary())
        self._pairs = np.unique(_pair_keys(tokens, words.windows(2)[0]))
        self._sizes = words.counts.tolist()
        sequences = (part.tolist() for part in np.split(tokens, words.offsets[1:-1]))
        self._automaton = automaton = SuffixAutomaton(sequences)

        self._seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        n_templates = len(catalogue.templates)
        seed_len = catalogue.min_match
        for template, states in enumerate(automaton.prefix_states[:n_templates]):
            for end in range(seed_len - 1, len(states)):
                self._seeds[automaton.suffix_state(states[end], seed_len)].append(
                    (template, end)
                )
        self._phrases: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for (label, _), states in zip(
            catalogue.phrases, automaton.prefix_states[n_templates:]
        ):
            size = len(states)
            phrase_state = automaton.suffix_state(states[-1], size)
            for state, max_length in enumerate(automaton.longest):
                if (
                    max_length >= size
                    and automaton.suffix_state(state, size) == phrase_state
                ):
                    self._phrases[state].append((label, size))

    def scan(self, texts: pa.Array) -> dict[str, Sequence]:
        words = arrays.Words.split(texts, arrays.ALPHANUMERIC, lower=True)
        tokens = (
            pc.index_in(words.values, self._vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        # Skip words outside any known bigram: they cannot be in a match of two or more words.
        bigram_starts = np.flatnonzero(
            (tokens[:-1] != UNKNOWN) & (tokens[1:] != UNKNOWN)
        )
        bigram_starts = bigram_starts[
            np.isin(_pair_keys(tokens, bigram_starts), self._pairs)
        ]
        candidates = np.union1d(bigram_starts, bigram_starts + 1)
        bounds = np.searchsorted(candidates, words.offsets)
        mentions, spans = [], []
        for base, start, stop in zip(words.offsets, bounds, bounds[1:]):
            idx = candidates[start:stop]
            steps = self._automaton.matching_statistics(
                (idx - base).tolist(), tokens[idx].tolist()
            )
            statistics = [step for step in steps if step[2] > 1]
            mentions.append(list(self._mentions(statistics)))
            spans.append(self._spans(self._chains(self._long_matches(statistics))))
        return {"n_words": words.counts, "mentions": mentions, "spans": spans}

    def _mentions(
        self, statistics: list[tuple[int, int, int]]
    ) -> Iterator[tuple[str, int]]:
        for position, state, length in statistics:
            for label, size in self._phrases.get(state, ()):
                if size <= length:
                    yield label, position - size + 1

    def _long_matches(self, statistics: list[tuple[int, int, int]]) -> list[Match]:
        """Return all maximal template matches, ordered by start position."""
        seed_len = self._catalogue.min_match
        matches: list[Match] = []
        active_matches: dict[tuple[int, int], Match] = {}
        for position, state, length in statistics:
            if length < seed_len:
                continue
            for template, end in self._seeds.get(
                self._automaton.suffix_state(state, seed_len), ()
            ):
                match = active_matches.get((template, position - end))
                if match and match.last == position - 1:
                    match.last, match.end, match.covered = (
                        position,
                        end,
                        match.covered + 1,
                    )
                else:
                    matches.append(
                        Match(
                            template, position - seed_len + 1, position, end, seed_len
                        )
                    )
                    active_matches[template, position - end] = matches[-1]
        return matches

    def _chains(self, matches: list[Match]) -> Iterator[Match]:
        """Yield the chain with the highest template coverage ending at each match."""
        max_gap = self._catalogue.max_gap
        recent: dict[int, list[Match]] = defaultdict(list)
        for match in matches:
            candidates = [
                c for c in recent[match.template] if c.last + max_gap + 1 >= match.first
            ]
            best = match
            for chain in candidates:
                added = min(
                    match.covered, match.last - chain.last, match.end - chain.end
                )
                can_extend = (
                    added > 0 and match.end - match.covered - chain.end <= max_gap
                )
                if can_extend and chain.covered + added > best.covered:
                    covered = chain.covered + added
                    best = Match(
                        match.template, chain.first, match.last, match.end, covered
                    )
            recent[match.template] = [*candidates, best]
            yield best

    def _spans(self, chains: Iterable[Match]) -> list[tuple[str, int, int, float]]:
        catalogue, sizes = self._catalogue, self._sizes
        spans, assigned = [], set()
        for chain in sorted(
            chains, key=lambda c: (-c.covered, sizes[c.template], c.template)
        ):
            size = sizes[chain.template]
            words = range(chain.first, chain.last + 1)
            required = max(
                catalogue.min_coverage * size, min(catalogue.min_covered, size)
            )
            if chain.covered >= min(
                required, catalogue.min_excerpt
            ) and assigned.isdisjoint(words):
                assigned.update(words)
                label, _ = catalogue.templates[chain.template]
                spans.append((label, chain.first, chain.last, chain.covered / size))
        return sorted(spans, key=lambda span: span[1])


def _pair_keys(tokens: np.ndarray, bigram_starts: np.ndarray) -> np.ndarray:
    return tokens[bigram_starts].astype(np.int64) << 32 | tokens[bigram_starts + 1]
