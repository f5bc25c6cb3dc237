"""Vectorised NumPy and Arrow helpers for processing a batch of texts within a task."""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

# Lookup tables that map word bytes to 1. Non-ASCII bytes always count as word bytes.
NOT_BLANK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(
    byte > 127 or chr(byte) in ascii_letters + digits for byte in range(256)
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the n + 1 offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Copy byte ranges, which may overlap, into an Arrow binary array."""
    buffer = data.tobytes()
    bounds = zip(starts.tolist(), stops.tolist())
    return pa.array([buffer[start:stop] for start, stop in bounds], pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n consecutive segments to n + 1 offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment. Cheaper than `segment_sums` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate(([0], changes, [len(values)]))
        if len(values)
        else np.zeros(1, np.int64)
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    """Look up each query in the sorted `keys` and return its value, or `default` if absent."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each segment of `indices`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.to_numpy()[offsets], selected.values
    )


def byte_flags(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that `lookup_table` maps to 1."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. Text i spans `values[offsets[i] : offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes, lower: bool = False) -> "Words":
        """Split texts into maximal runs of `word_bytes`, lowercasing A-Z if `lower` is set."""
        data, offsets = flatten_bytes(texts)
        in_word = byte_flags(data, word_bytes)
        prev_in_word = np.concatenate(([False], in_word))
        prev_in_word[offsets] = False
        is_start = in_word & ~prev_in_word[:-1]
        buffer = data[in_word]
        if lower:
            buffer = np.frombuffer(buffer.tobytes().lower(), np.uint8)
        values = binary_array(
            buffer, np.append(np.flatnonzero(is_start[in_word]), len(buffer))
        )
        return cls(values, np.searchsorted(np.flatnonzero(is_start), offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary.to_numpy(False).tolist(), encoded.indices.to_numpy()

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every word n-gram within a text, and per-text offsets."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return expand_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def window_hashes(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `ngram_size` codes."""
    hashes = np.zeros(max(len(codes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes = mix64(hashes + codes[offset : offset + len(hashes)])
    return hashes
