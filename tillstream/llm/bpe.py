"""Byte-level BPE encoding and decoding with a local rank file.

The ``tiktoken`` library does the merges. Long texts are first cut where the
split pattern always starts a new match, which keeps memory and stack use
bounded and leaves every token id as it would be for the whole text.

A null text counts as empty; an empty text has no ids. Special tokens are not
recognised: their strings are encoded as ordinary text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words, numbers and symbols each take one leading space; contractions stand alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that the split pattern's ``\s`` matches (Unicode White_Space).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_END = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LONG_RUN = re.compile(f"[{_SPACE}]{{4096,}}")
_PART_CHARS = 32_768


def split_safely(text: str, part_chars: int = _PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut ``text`` into parts that can be encoded one by one.

    Yields ``(part, whole)``; ``whole`` marks a long run of white space, which
    is a single match of the split pattern. All other cuts lie between a
    visible character and white space, where no match of the pattern reaches
    across.
    """
    if len(text) <= part_chars:
        yield text, False
        return
    start = 0
    for run in _LONG_RUN.finditer(text):
        yield from _cut_words(text[start : run.start()], part_chars)
        # the last white space before a word belongs to the word's own match
        start = run.end() if run.end() == len(text) else run.end() - 1
        yield text[run.start() : start], True
    yield from _cut_words(text[start:], part_chars)


def _cut_words(text: str, part_chars: int) -> Iterator[tuple[str, bool]]:
    start = 0
    while len(text) - start > part_chars and (cut := _WORD_END.search(text, start + part_chars)):
        yield text[start : cut.start()], False
        start = cut.start()
    if start < len(text):
        yield text[start:], False


class BpeCodec:
    """Encodes and decodes texts by the ranks of a ``.tiktoken`` file's content."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._runs = tiktoken.Encoding("runs", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        parts = [
            np.asarray((self._runs if whole else self._words).encode_ordinary(part), dtype="<u4")
            for part, whole in split_safely(text or "")
        ]
        return np.concatenate(parts) if parts else np.empty(0, dtype="<u4")

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a short text."""
        return self._words.encode_ordinary(word) if len(word) < _PART_CHARS else self.encode(word).tolist()

    def decode(self, ids: np.ndarray) -> bytes:
        """The exact bytes that the ids stand for, valid UTF-8 or not."""
        return self._words.decode_bytes(ids.tolist())


_CODECS: dict[bytes, BpeCodec] = {}


def load_codec(rank_file: bytes) -> BpeCodec:
    """The codec of ``rank_file``, kept for the next batch."""
    if rank_file not in _CODECS:
        _CODECS.clear()
        _CODECS[rank_file] = BpeCodec(rank_file)
    return _CODECS[rank_file]


def read_ranks(path: str) -> bytes:
    """Content of a rank file (about half a megabyte), shipped to the tasks with the function that needs it."""
    return Path(path).read_bytes()


def encode_text(text: Column | str, rank_file: bytes) -> Column:
    """Token ids of ``text`` as binary: four little-endian bytes for each id."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = load_codec(rank_file)
        return pa.array([codec.encode(text.as_py()).tobytes() for text in texts], pa.binary())

    # marked so that Spark encodes once and does not repeat it for each use of the ids
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column | str, rank_file: bytes) -> Column:
    """Bytes behind binary token ids as ``encode_text`` makes them; null ids count as none."""

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        codec = load_codec(rank_file)
        return pa.array([codec.decode(np.frombuffer(ids.as_py() or b"", dtype="<u4")) for ids in batch], pa.binary())

    return decode(ids)


def token_count(ids: Column | str) -> Column:
    """Number of ids in a binary id column."""
    return (F.octet_length(F.col(ids) if isinstance(ids, str) else ids) / 4).cast("long")
