"""Vectorised byte-level BPE tokenization over batches of texts.

Each task deduplicates the words in a large batch and represents their bytes as linked lists. An
inverted index maps each mergeable token pair to its positions. Merges are applied in rank order,
each to all of its positions at once, and only the two pairs adjacent to a merge are reindexed.
Words are tokenized independently of their context, so batches share no state and the job needs
no shuffle.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from candlemill.llm import arrays
from candlemill.llm.frames import pack_passthrough, map_texts, unpack_passthrough, utf8
from candlemill.llm.vocabularies import SPLIT_PATTERN, read_ranks, unassigned_characters

MERGE_BATCH_BYTES = 8 << 20
NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary that maps token ids to bytes and sorted token pairs to their merged tokens.

    Pre-tokenization treats the characters in `unassigned` as symbols.
    """

    tokens: pa.Array
    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    unassigned: frozenset[str]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        return cls.from_ranks(read_ranks(path))

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary by reconstructing the merge rules, which rank files do not store."""
        alphabet = [bytes([byte]) for byte in range(256)]
        if sorted(ranks.values()) != list(range(len(ranks))) or not ranks.keys() >= set(
            alphabet
        ):
            raise ValueError(
                "ranks must run from 0 without gaps and cover all 256 bytes"
            )
        merges = sorted(
            (*_find_merge_pair(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        return cls(
            pa.array(sorted(ranks, key=ranks.get), pa.large_binary()),
            np.array([ranks[byte] for byte in alphabet], np.int32),
            left << 32 | right,
            merged.astype(np.int32),
            unassigned_characters(),
        )

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id (also its merge rank), or NONE if it has no merge."""
        return arrays.lookup_sorted(
            self.pairs, self.merged, left.astype(np.int64) << 32 | right, NONE
        )


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Find the two token ids that merge into `token` by applying all lower-rank merges."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = (parts[i] + parts[i + 1] for i in range(len(parts) - 1))
        rank, i = min(
            (ranks.get(pair, token_rank), i) for i, pair in enumerate(candidates)
        )
        if rank >= token_rank:
            raise ValueError(
                f"token {token!r} is not a merge of two tokens of lower rank"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full text into `n_tokens` and `ids`, without special tokens.

    With `round_trip`, the same pass adds `packed` (the ids as little-endian uint32 values for data
    loaders to memory-map) and `decoded` (the ids decoded back to bytes).

    Null or empty text produces no tokens. Texts and words may be of any length. When pairs overlap,
    as in "aaa", the leftmost merges first. Duplicate rows are encoded identically, columns not in
    `keep` are dropped, and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = encode_block(texts, vocabulary)
        columns = {"n_tokens": ids.value_lengths(), "ids": ids}
        if round_trip:
            columns |= {
                "packed": _pack_ids(ids),
                "decoded": decode_block(ids, vocabulary),
            }
        return columns

    result_schema = "n_tokens long, ids array<int>"
    if round_trip:
        result_schema += ", packed binary, decoded binary"
    df = docs.select(pack_passthrough(keep), utf8(text).alias("text"))
    df = map_texts(df, lambda: encode_batch, result_schema, MERGE_BATCH_BYTES)
    return unpack_passthrough(df, df.columns[1:])


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null list gives empty bytes; an unknown id raises an error."""

    @arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return decode_block(id_lists, vocabulary)

    return decoded(ids)


def decode_block(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids in a batch to bytes."""
    data, offsets = arrays.flatten_bytes(vocabulary.tokens.take(ids.flatten()))
    row_offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return arrays.binary_array(data, offsets[row_offsets]).cast(pa.binary())


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    data = ids.values.to_numpy().astype("<u4").view(np.uint8)
    return arrays.binary_array(
        data, 4 * arrays.lengths_to_offsets(ids.value_lengths().to_numpy())
    )


def encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text in a batch as a list of token ids."""
    chunks = _split_chunks(texts)
    distinct_chunks, chunk_indices = chunks.distinct()
    words = _pretokenize(distinct_chunks, vocabulary.unassigned)
    encoded_words = words.values.dictionary_encode()
    ids_by_word = apply_merges(encoded_words.dictionary, vocabulary)
    ids_by_chunk = arrays.concat_lists(
        ids_by_word, encoded_words.indices, words.offsets
    )
    return arrays.concat_lists(ids_by_chunk, chunk_indices, chunks.offsets)


def _split_chunks(texts: pa.Array) -> arrays.Words:
    """Split texts before each space that is adjacent to a visible ASCII character.

    No match of the split pattern crosses these boundaries, so regex matching, the slowest step,
    only needs to run once per distinct chunk.
    """
    data, offsets = arrays.flatten_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    splits = np.zeros(len(data) + 1, np.bool_)
    splits[offsets] = True
    splits[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | (is_visible[2:] & ~splits[2:-1])
    )
    splits = np.flatnonzero(splits)
    return arrays.Words(
        arrays.binary_array(data, splits), np.searchsorted(splits, offsets)
    )


def _pretokenize(chunks: list[bytes], unassigned: frozenset[str]) -> arrays.Words:
    pattern = regex.compile(SPLIT_PATTERN)

    def split_words(text: str) -> list[str]:
        if text.isascii() or unassigned.isdisjoint(text):
            return pattern.findall(text)
        masked = "".join(
            "#" if character in unassigned else character for character in text
        )
        return [text[match.start() : match.end()] for match in pattern.finditer(masked)]

    words, offsets = [], [0]
    for chunk in chunks:
        for word in split_words(chunk.decode(errors="surrogateescape")):
            words.append(word.encode(errors="surrogateescape"))
        offsets.append(len(words))
    return arrays.Words(pa.array(words, pa.large_binary()), np.array(offsets))


class PairIndex:
    """An inverted index from the rank of a token pair to the positions of its left token."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, NONE, np.int32)
        self._lists: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs starting at `positions`, invalidating any previous entries there."""
        self.rank_at[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = arrays.run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if rank not in self._lists:
                self._lists[rank] = []
                heapq.heappush(self._pending, rank)
            self._lists[rank].append(positions[start:stop])

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (rank, sorted positions) in rank order, skipping stale entries."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            positions = np.concatenate(self._lists.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                yield rank, np.sort(positions)


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges and return each word's token ids. Words must be non-empty."""
    data, offsets = arrays.flatten_bytes(words)
    ids = vocabulary.byte_tokens[data]
    next_pos = np.arange(1, len(data) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = NONE
    index = PairIndex(len(data))

    def index_pairs(left_pos: np.ndarray) -> None:
        index.put(left_pos, vocabulary.merge_of(ids[left_pos], ids[next_pos[left_pos]]))

    index_pairs(np.flatnonzero(next_pos != NONE))
    for rank, left_pos in index.in_rank_order():
        left_pos = _drop_overlapping_pairs(left_pos, next_pos)
        right_pos = next_pos[left_pos]
        ids[left_pos], ids[right_pos] = rank, NONE
        index.rank_at[left_pos] = index.rank_at[right_pos] = NONE
        next_pos[left_pos] = next_pos[right_pos]
        non_tail = left_pos[next_pos[left_pos] != NONE]
        prev_pos[next_pos[non_tail]] = non_tail
        preds = prev_pos[left_pos]
        # Predecessors that were merged in this step are already included in `non_tail`.
        index_pairs(
            np.concatenate((preds[(preds != NONE) & (ids[preds] != rank)], non_tail))
        )
    remaining_pos = np.flatnonzero(ids != NONE)
    return pa.ListArray.from_arrays(
        np.searchsorted(remaining_pos, offsets), ids[remaining_pos]
    )


def _drop_overlapping_pairs(left_pos: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, leftmost first, where pairs overlap (as in a run of equal tokens)."""
    overlaps = next_pos[left_pos[:-1]] == left_pos[1:]
    if not overlaps.any():
        return left_pos
    indices = np.arange(len(left_pos))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return left_pos[(indices - run_start) % 2 == 0]
