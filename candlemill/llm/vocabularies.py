"""Public tokenizer vocabulary files, read once and shipped to the executors with the tasks."""

import base64
import os
import sys
from functools import cache
from pathlib import Path

import numpy as np
import regex
import tiktoken

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

# Pre-tokenization pattern for the rank files. BPE merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-id mapping from a file with a base64 token and its rank on each line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def unassigned_characters() -> frozenset[str]:
    """Return the letters and digits that `regex` matches but tiktoken's older Unicode tables lack.

    tiktoken splits these like symbols at inference time, so training data must be split the same
    way.
    """
    pattern = r"[\p{L}\p{N}]+"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    alnum_chars = "".join(
        regex.findall(pattern, code_points.decode("utf-32-le", "ignore"))
    )
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alnum_chars).difference(
        encoding.decode(encoding.encode_ordinary(alnum_chars))
    )
