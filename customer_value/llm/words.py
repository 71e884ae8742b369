"""Hash the words of many texts at once with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters, in lower case.
Each word becomes a 64-bit number that depends on its bytes alone, so tasks on
different machines agree on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

#: Words as they stand between ASCII white space, for regular expressions.
SPACED_WORD = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 14

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_powers: dict[int, np.ndarray] = {}


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand rows at a time, so that long ones fit in a worker's memory.

    Sets Arrow's batch size for the session unless it is smaller already.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "10000")) <= 1000:
        spark.conf.set(name, "1000")


class WordBlock(NamedTuple):
    """Words of the texts ``first`` to ``first + len(offsets) - 2`` of a batch."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    found = _powers.get(int(base))
    if found is None or len(found) < n:
        found = np.full(max(n, BLOCK_BYTES + BLOCK_TEXTS), base, dtype=np.uint64)
        found[0] = 1
        np.multiply.accumulate(found, out=found)
        if len(found) <= 4 * BLOCK_BYTES:
            _powers[int(base)] = found
    return found[:n]


def _hash_segment(data: bytes, beginning: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, or of their first bytes, and the byte at which each starts."""
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], _IS_WORD[codes], [False])).view(np.int8)))
    starts = edges[::2]
    ends = np.minimum(edges[1::2], starts + beginning)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[codes] * _power(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(codes))[starts]), starts


def _segments(data: bytes) -> Iterator[bytes]:
    """Cut a long text between words, so that memory does not follow its length."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and _IS_WORD[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def word_blocks(texts: Iterable[str | None], beginning: int | None = None) -> Iterator[WordBlock]:
    """Hashed words of consecutive texts, in blocks of about a megabyte of text.

    A null text has no words. A text longer than a block makes up one of its own. With
    ``beginning``, only so many bytes of each word count, so inflected forms are alike.
    """
    waiting: list[bytes] = []
    size = first = 0
    longest = beginning or 1 << 40

    def block() -> WordBlock:
        joined = b"\n".join(waiting) + b"\n"
        hashes, starts = _hash_segment(joined, longest)
        ends = np.cumsum([len(t) + 1 for t in waiting])
        return WordBlock(first, hashes, np.concatenate(([0], np.searchsorted(starts, ends))))

    for text in texts:
        data = text.lower().encode("utf-8", "replace") if isinstance(text, str) else b""
        if waiting and (size + len(data) > BLOCK_BYTES or len(waiting) == BLOCK_TEXTS):
            yield block()
            first, size, waiting = first + len(waiting), 0, []
        if len(data) > BLOCK_BYTES:
            hashes = np.concatenate([_hash_segment(s, longest)[0] for s in _segments(data)])
            yield WordBlock(first, hashes, np.array([0, len(hashes)]))
            first += 1
        else:
            waiting.append(data)
            size += len(data) + 1
    if waiting:
        yield block()


def word_hash(word: str) -> int:
    """The hash that ``word_blocks`` gives to one word."""
    return int(_hash_segment(word.lower().encode())[0][0])
