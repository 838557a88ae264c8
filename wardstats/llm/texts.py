"""Words of Arrow text columns as numpy arrays, and digests of whole texts.

Everything works on the UTF-8 bytes Spark hands to a task, without building a
Python string per word. A word is a run of bytes other than ASCII white space,
which is also a run of such characters, as white space never occurs inside a
multi-byte character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wardstats.session import scratch_folder

#: Bytes of text handled at once: numpy needs about 40 bytes of memory for each.
SLICE_BYTES = 1 << 20

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = bytes.maketrans(UPPER, LOWER)
LOWER_TABLE = np.frombuffer(ASCII_LOWER, np.uint8)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_MULTIPLIER = 0x9E3779B97F4A7C15 | 3
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: word ``i`` is ``data[start[i]:end[i]]``; text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial over its bytes' random values, scrambled."""
        n = len(self.data)
        up, down = _powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:n], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


_power_cache: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers and their inverses modulo 2**64."""
    if len(_power_cache.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        for name, factor in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
            powers = np.full(size, factor, np.uint64)
            powers[0] = 1
            _power_cache[name] = np.cumprod(powers)
    return _power_cache["up"], _power_cache["down"]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of rows with about ``most`` bytes; null counts as empty.

    A text longer than that gets a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        stop = min(stop, len(column))
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
    pa.default_memory_pool().release_unused()  # else every worker process keeps what its largest batch took


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """The words of the texts that lie one after the other in ``data``, with A-Z in lower case if asked."""
    if lower:
        data = LOWER_TABLE[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as no column of ``df`` has, in either case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text_digest(docs: DataFrame, text: str, name: str, words_only: bool = False) -> DataFrame:
    """``docs`` with the SHA-256 of the text with A-Z in lower case; null counts as empty.

    With ``words_only`` the text is reduced to its words, a space between each
    two, so that texts which differ in white space alone share a digest.
    """
    at = docs.columns.index(text)

    def digest(value: bytes | None) -> bytes:
        value = (value or b"").translate(ASCII_LOWER)
        return hashlib.sha256(b" ".join(value.split()) if words_only else value).digest()

    def run(batches):
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            digests = pa.array([digest(x.as_py()) for x in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, digests], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.BinaryType())]))


def keep(df: DataFrame) -> DataFrame:
    """``df`` written to a table in the shared checkpoint folder and read from there.

    It is computed once and safe from lost executors. Spark knows the table's
    size, so joins can send a small one to all executors, and a join with it
    starts from rows in any order, so a frequent key can be split.
    """
    path = scratch_folder(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Memo:
    """Values already worked out for words, by hash, as two sorted arrays; forgets all beyond ``most`` words."""

    def __init__(self, most: int = 1 << 20):
        self.most, self.hashes, self.values = most, np.empty(0, np.uint64), np.empty(0, np.int64)

    def of(self, words: Words, work) -> np.ndarray:
        """One value for each word; ``work(list of words as bytes)`` gives those of words not met before."""
        hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        known = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        values = np.zeros(len(hashes), np.int64)
        values[known] = self.values[at[known]]
        if not known.all():
            raw = words.data.tobytes()
            new = first[~known]
            values[~known] = work([raw[a:b] for a, b in zip(words.start[new].tolist(), words.end[new].tolist())])
            if len(self.hashes) > self.most:
                self.hashes, self.values = self.hashes[:0], self.values[:0]
            hashes = np.concatenate([self.hashes, hashes[~known]])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.values = hashes[order], np.concatenate([self.values, values[~known]])[order]
        return values[inverse]


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of word values over each text."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


class Sequences:
    """The ids that ``encode`` gives for words, each worked out once; forgets all beyond ``most`` ids."""

    def __init__(self, encode, most: int = 1 << 21):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.memo, self.ids, self.size = Memo(1 << 62), [np.empty(0, np.int32)], 0

    def _add(self, words: list[bytes]) -> np.ndarray:
        found = self.encode(words)
        sizes = np.array([len(f) for f in found], np.int64)
        places = self.size + np.cumsum(sizes) - sizes
        self.ids.append(np.concatenate(found).astype(np.int32))
        self.size += int(sizes.sum())
        return places << 28 | sizes

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids one after the other, and the number of ids up to each word."""
        if self.size > self.most:
            self._clear()
        values = self.memo.of(words, self._add)
        self.ids = [np.concatenate(self.ids)]
        sizes = values & (1 << 28) - 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[0][np.arange(ends[-1]) + np.repeat((values >> 28) - ends[:-1], sizes)], ends
