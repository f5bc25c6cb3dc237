"""Suffix sorting using prefix-free parsing.

A rolling hash marks trigger strings, and a phrase runs from one trigger to the end of the next. No
phrase suffix is then a prefix of another, so suffixes of the text are ordered by their first phrase
suffix, with ties broken by the following suffix of the parse (Boucher et al., "Prefix-free parsing
for building big BWTs").
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.llm import arrays

TRIGGER_BYTES = 8
HASH_BASE = 0x01000193
HASH_MIXER = 0x9E3779B1


@dataclass(frozen=True)
class ParsingConfig:
    """Parsing settings: windows of `length` bytes, with about one trigger per `modulus` positions.

    A window's anchor is its first trigger. If its first half has no trigger, the position with the
    smallest hash in that half is used instead, which bounds phrase length. Either way, identical
    windows have their anchor at the same offset and share the `head_bytes` bytes starting there.
    """

    length: int = 400
    modulus: int = 100
    symbol_bytes: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if self.length < 2 * TRIGGER_BYTES or self.modulus < 2:
            raise ValueError(
                f"length must be at least {2 * TRIGGER_BYTES} and modulus at least 2"
            )

    @property
    def reach(self) -> int:
        return self.length // 2

    @property
    def head_bytes(self) -> int:
        return self.length - self.reach + 1

    def spelled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as a flat byte buffer, with the offsets of the text boundaries."""
        return arrays.flatten_bytes(texts)

    def levels(self, data: np.ndarray) -> np.ndarray:
        """Compute the Karp-Rabin hash at each position by doubling, with 0 marking triggers."""
        hashes, width = data.astype(np.uint32), 1
        while width < TRIGGER_BYTES:
            hashes = (
                hashes[:-width] * np.uint32(pow(HASH_BASE, width, 2**32))
                + hashes[width:]
            )
            width *= 2
        hashes *= np.uint32(HASH_MIXER)
        hashes *= hashes >= 2**32 // self.modulus
        return hashes

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor position of every full-length window in `data`."""
        hashes = self.levels(data)
        keys = np.empty((len(hashes), 2), "<u4")
        keys[:, 0], keys[:, 1] = np.arange(len(hashes), dtype=np.uint32), hashes
        keys, width = keys.view("<u8").ravel(), 1
        while width < self.reach:
            step = min(width, self.reach - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        return keys[: max(len(data) - self.length + 1, 0)].astype(np.uint32)


class WordParsingConfig(ParsingConfig):
    """Encodes each word as its 64-bit hash, so all windows contain the same number of words."""

    symbol_bytes = 8

    def spelled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = arrays.Words.split(texts, arrays.NOT_BLANK)
        vocabulary, tokens = words.distinct()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), "<u8", len(vocabulary)
        )
        return hashes[tokens].view(np.uint8), words.offsets * self.symbol_bytes


def find_repeated_windows(
    contexts: pa.Array, anchor_offsets: np.ndarray, config: ParsingConfig
) -> np.ndarray:
    """Return a mask over the windows of all contexts, in order, marking those with a duplicate.

    All windows of a context share one anchor, at the byte given by `anchor_offsets`. Identical
    windows are adjacent in suffix order, with the same phrase suffix followed by a long enough
    common prefix.
    """
    data, offsets = arrays.flatten_bytes(contexts)
    starts = offsets[:-1]
    anchors = offsets[:-1] + anchor_offsets
    ends = offsets[1:]
    counts = ends - starts - config.length + 1
    context_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    window_offsets = arrays.expand_ranges(np.zeros_like(counts), counts).astype(
        np.int32
    )

    dictionary = arrays.copy_byte_ranges(
        data, starts, anchors + TRIGGER_BYTES
    ).dictionary_encode()
    phrase_bytes, phrase_offsets = arrays.flatten_bytes(dictionary.dictionary)
    phrase_starts = phrase_offsets[dictionary.indices.to_numpy()]
    dictionary_rank = suffix_ranks(phrase_bytes, phrase_offsets)[
        phrase_starts[context_ids] + window_offsets
    ]

    parse_order = _parse_order(data, anchors, ends, config)
    parse_rank = np.argsort(parse_order).astype(np.int32)[context_ids]
    lcp = _common_prefix_lengths(
        data, anchors[parse_order], ends[parse_order], config.length
    )

    order = np.argsort(dictionary_rank << 32 | parse_rank)
    ties = np.flatnonzero(np.diff(dictionary_rank[order]) == 0)
    lower, upper = order[ties], order[ties + 1]
    pair_lcp = range_minima(lcp, parse_rank[lower], parse_rank[upper])
    equal = (
        anchor_offsets[context_ids[lower]] - window_offsets[lower] + pair_lcp
        >= config.length
    )
    is_duplicate = np.zeros(len(context_ids), np.bool_)
    is_duplicate[lower[equal]] = is_duplicate[upper[equal]] = True
    return is_duplicate


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the inverse suffix array of several strings by prefix doubling. Equal suffixes tie."""
    lengths = np.diff(offsets)
    remaining = (np.repeat(offsets[1:], lengths) - np.arange(len(symbols))).astype(
        np.int32
    )
    ranks = symbols.astype(np.int64) + 1
    n_classes = 0
    width = 1
    while width < lengths.max(initial=0):
        pairs = ranks * (ranks.max() + 1)
        pairs[:-width] += ranks[width:] * (remaining[:-width] > width)
        ranks, width = pairs, 2 * width
        if pairs.max() >= 2**31:
            classes, ranks = np.unique(pairs, return_inverse=True)
            ranks += 1
            if len(classes) == n_classes:
                break
            n_classes = len(classes)
    return ranks


def range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using a sparse table."""
    table = np.tile(values, (max(len(values), 1).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    levels = np.frexp(stops - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, stops - (1 << levels)])


def _parse_order(
    data: np.ndarray, anchors: np.ndarray, ends: np.ndarray, config: ParsingConfig
) -> np.ndarray:
    """Return context indices sorted by the text from the anchor, using the parse's suffix array."""
    triggers = np.flatnonzero(config.levels(data) == 0)
    context_ids = np.searchsorted(ends, triggers, "right")
    inner = triggers[
        (triggers > anchors[context_ids])
        & (triggers + TRIGGER_BYTES <= ends[context_ids])
    ]
    starts = np.sort(np.concatenate((anchors, inner)))
    offsets = np.append(np.searchsorted(starts, anchors), len(starts))
    stops = np.roll(starts, -1) + TRIGGER_BYTES
    stops[offsets[1:] - 1] = ends
    parse = pc.rank(
        arrays.copy_byte_ranges(data, starts, stops), tiebreaker="dense"
    ).to_numpy()
    return np.argsort(suffix_ranks(parse, offsets)[offsets[:-1]])


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of adjacent ranges, capped at `max_length`."""
    rows = sliding_window_view(
        np.append(data, np.zeros(max_length, np.uint8)), max_length
    )[starts]
    mismatches = rows[1:] != rows[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), max_length)
    lengths = ends - starts
    return np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1])).astype(np.int32)
