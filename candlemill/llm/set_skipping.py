"""Set similarity join within a single tile, using index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join".
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from candlemill.llm import arrays

UNKNOWN = -1
INT32_MAX = 2**31 - 1


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold in percent and its derived filters. Methods accept arrays or columns.

    A token's `suffix_len` is the number of tokens from it to the end of its set, inclusive. The
    overlap of two sets is at most the suffix length of their first shared token in either set.
    """

    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def links(self, overlap, size, other_size):
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def probes(self, suffix_len, size):
        """Return whether a token can be the first shared with any matching set (probe prefix)."""
        return 100 * suffix_len >= self.percent * size

    def indexes(self, suffix_len, size):
        """Return whether a token is in the index prefix.

        Such a token can be the first one shared with a matching set of equal or greater size.
        """
        return self.links(suffix_len, size, size)


class BlockIndex:
    """Inverted index of set prefixes, with postings blocked by set size and sorted by position.

    The required overlap is constant within a block, so once an entry fails the position filter,
    the rest of the block is skipped.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        rule: JaccardThreshold,
    ):
        self._percent = rule.percent
        set_ids = arrays.segment_ids(offsets)
        suffix_lens = offsets[set_ids + 1] - np.arange(len(tokens))
        in_prefix = rule.indexes(suffix_lens, sizes[set_ids])
        set_ids = set_ids[in_prefix]
        suffix_lens = suffix_lens[in_prefix]
        self._blocks, block_ids = np.unique(
            tokens[in_prefix] << 32 | sizes[set_ids], return_inverse=True
        )
        entries = block_ids << 32 | INT32_MAX - suffix_lens
        order = np.argsort(entries)
        self._entries = entries[order]
        self._sets = set_ids[order]
        self._starts = arrays.run_offsets(block_ids[order])

    def probe(
        self, tokens: np.ndarray, suffix_lens: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the IDs of sets no larger than `size` that pass the length and position filters.

        The result may contain duplicates.
        """
        percent = self._percent
        min_size = -(-percent * size // 100)
        max_sizes = np.minimum(size, (100 + percent) * suffix_lens // percent - size)
        first = np.searchsorted(self._blocks, tokens << 32 | min_size)
        stop = np.searchsorted(self._blocks, tokens << 32 | max_sizes, "right")
        block_ids = arrays.expand_ranges(first, np.maximum(stop - first, 0))
        min_overlaps = -(
            -percent * (size + (self._blocks[block_ids] & INT32_MAX)) // (100 + percent)
        )
        cutoffs = np.searchsorted(
            self._entries, block_ids << 32 | INT32_MAX - min_overlaps, "right"
        )
        starts = self._starts[block_ids]
        return self._sets[arrays.expand_ranges(starts, cutoffs - starts)]


class Tile:
    """A group of sets sorted by ascending size, with tokens in a common global order.

    A set may omit leading tokens that are unique to it; `sizes` still includes them.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        rule: JaccardThreshold,
    ):
        order = np.argsort(tokens)
        self._lists = arrays.run_offsets(tokens[order])
        self._holders = arrays.segment_ids(offsets)[order]
        self._tokens = np.empty(len(tokens), np.int64)
        self._tokens[order] = arrays.segment_ids(self._lists)
        self._offsets = offsets
        self._sizes = sizes
        self._rule = rule
        self._index = BlockIndex(self._tokens, offsets, sizes, rule)
        self._marks = np.zeros(len(self._lists), np.bool_)

    def answers(
        self, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(set_id, matches, overlaps)`, matching against earlier sets with another label.

        The caller may merge `labels` between iterations to skip redundant matches. A set's matches
        are highly similar to it, so their overlaps are computed incrementally from its own.
        """
        processed = np.zeros(len(labels), np.bool_)
        for base_id in range(len(labels) - 1, 0, -1):
            if processed[base_id]:
                continue
            base_overlaps = np.full(len(labels), UNKNOWN)
            candidates = self._candidates(base_id, labels)
            base_overlaps[candidates] = self._counted(base_id, candidates)
            matches, overlaps = self._linked(
                base_id, candidates, base_overlaps[candidates]
            )
            yield base_id, matches, overlaps
            for match_id in matches[~processed[matches]]:
                candidates = self._candidates(match_id, labels)
                if len(candidates):
                    overlaps = self._derived(
                        match_id, base_id, base_overlaps, candidates
                    )
                    yield match_id, *self._linked(match_id, candidates, overlaps)
            processed[matches] = True

    def _own(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _held_by(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._own(set_id)] = True
        in_set = self._marks[tokens]
        self._marks[self._own(set_id)] = False
        return in_set

    def _candidates(self, set_id: int, labels: np.ndarray) -> np.ndarray:
        label_differs = labels[:set_id] != labels[set_id]
        if not label_differs.any():
            return np.zeros(0, np.int64)
        tokens = self._own(set_id)
        size = self._sizes[set_id]
        suffix_lens = np.arange(len(tokens), 0, -1)
        in_prefix = self._rule.probes(suffix_lens, size)
        is_candidate = np.zeros(len(labels), np.bool_)
        is_candidate[
            self._index.probe(tokens[in_prefix], suffix_lens[in_prefix], size)
        ] = True
        return np.flatnonzero(is_candidate[:set_id] & label_differs)

    def _counted(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Compute overlaps by scanning every token of the candidate sets."""
        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        in_set = self._held_by(
            set_id,
            self._tokens[arrays.expand_ranges(self._offsets[candidates], lengths)],
        )
        return arrays.segment_sums(in_set, arrays.lengths_to_offsets(lengths))

    def _derived(
        self,
        set_id: int,
        base_id: int,
        base_overlaps: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Derive overlaps from `base_overlaps` and the posting lists of the few differing tokens."""
        set_tokens = self._own(set_id)
        base_tokens = self._own(base_id)
        added_counts = self._holder_counts(
            set_tokens[~self._held_by(base_id, set_tokens)]
        )
        removed_counts = self._holder_counts(
            base_tokens[~self._held_by(set_id, base_tokens)]
        )
        overlaps = (base_overlaps + added_counts - removed_counts)[candidates]
        is_unknown = base_overlaps[candidates] == UNKNOWN
        overlaps[is_unknown] = self._counted(set_id, candidates[is_unknown])
        return overlaps

    def _holder_counts(self, tokens: np.ndarray) -> np.ndarray:
        posting_idx = arrays.expand_ranges(
            self._lists[tokens], self._lists[tokens + 1] - self._lists[tokens]
        )
        return np.bincount(self._holders[posting_idx], minlength=len(self._sizes))

    def _linked(
        self, set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = self._rule.links(
            overlaps, self._sizes[set_id], self._sizes[candidates]
        )
        return candidates[is_match], overlaps[is_match]
