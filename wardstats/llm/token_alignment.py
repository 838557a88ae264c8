"""Which tokens of two tokenizers cover the same text, and how well they agree over a corpus.

Both tokenizers encode a space and the text. A token's place is its range of bytes.
The start of each token finds the token of the other side that covers it, by an as-of
merge within the same text; the pairs found in both directions are all that overlap
(``links``). Where tokens of both sides end together, the text can be cut into
``groups`` of tokens that spell the same bytes.

No token of either side reaches across a space that follows a visible character, so
texts are cut there into stretches, and equal stretches of a slice are aligned once.

How often a pair of ids is linked in the whole corpus is summed up over slices of
documents of about ``SLICE`` bytes. A slice then receives the sums of its own pairs
only, so no task holds those of the corpus.

Defined results for odd input: texts that are null, empty or that a tokenizer does not
give back byte for byte have no tokens. Repeated rows are aligned each. Other columns
are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.texts import SLICE_BYTES, Words, keep, slices, text_sums

SLICE = 3 << 20
#: Slices that a task receives sums for.
SLICES_PER_TASK = 8
#: A pair of ids as one number: the first side's id times this, plus the second side's.
PAIR = 1 << 31
#: First bytes of the characters of several bytes among which there are white spaces.
MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Different stretches that are aligned at a time, which bounds the memory a task needs.
TOGETHER = 1 << 13


class Ragged(NamedTuple):
    """Lists of numbers one after the other: list ``i`` is ``flat[cuts[i]:cuts[i + 1]]``."""

    flat: np.ndarray
    cuts: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.cuts)

    def take(self, which: np.ndarray) -> Ragged:
        """The lists with the given numbers, in that order."""
        sizes = self.sizes[which]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        return Ragged(self.flat[np.arange(cuts[-1]) + np.repeat(self.cuts[which] - cuts[:-1], sizes)], cuts)


    @staticmethod
    def join(parts: Iterable[Ragged]) -> Ragged:
        """All parts' lists, one part after the other."""
        parts = [Ragged(np.empty(0, np.int64), np.zeros(1, np.int64)), *parts]
        return Ragged(np.concatenate([p.flat for p in parts]), np.concatenate([[0], np.cumsum(np.concatenate([p.sizes for p in parts]))]))


class Aligned(NamedTuple):
    """For each stretch its ids on both sides, how many of each are in each group, its links, and its groups as text."""

    a: Ragged
    b: Ragged
    a_sizes: Ragged
    b_sizes: Ragged
    links: Ragged
    texts: list[bytes]


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevel:
    """A byte-level tokenizer file; strings of special tokens inside a text are plain text."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer, byte = Tokenizer.from_str(content), _byte_of_character()
        self.tokenizer.encode_special_tokens = True
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else b""

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Pieces:
    """A SentencePiece model file, which puts a space before a text by itself."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        piece = lambda i: bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
        self.bytes = [piece(i) for i in range(self.model.get_piece_size())]
        self.space = self.model.piece_to_id("▁")

    def encode(self, texts: list[str]) -> list[list[int]]:
        found = self.model.encode([t[1:] for t in texts], num_threads=1)
        return [ids if len(t) > 1 else [self.space] for t, ids in zip(texts, found)]


def _visible(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space."""
    last = data[end - 1]
    return (last > 32) & ~((last >= 0x80) & (MAYBE_SPACE[data[end - 2]] | MAYBE_SPACE[data[end - 3]]))


def stretches(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Texts with a space put before each, cut before every space that follows a visible character."""
    full = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][full], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(full)])
    space = np.flatnonzero(data == 32)
    begins = np.zeros(len(data), bool)
    begins[space[_visible(data, space)]] = begins[offsets[:-1][full]] = True
    start = np.flatnonzero(begins)
    return Words(data, start, np.append(start[1:], len(data)) if len(start) else start, np.searchsorted(start, offsets))


def _hashes(words: Words) -> np.ndarray:
    """The hashes of stretches, worked out for about ``SLICE_BYTES`` at a time: a task needs many bytes of memory for each of text."""
    cuts = np.append(np.searchsorted(words.start, np.arange(0, len(words.data), SLICE_BYTES)), len(words.start)).tolist()
    parts = [np.empty(0, np.uint64)]
    for x, y in zip(cuts, cuts[1:]):
        if x < y:
            low, high = words.start[x], words.end[y - 1]
            parts.append(Words(words.data[low:high], words.start[x:y] - low, words.end[x:y] - low, words.first).hashes)
    return np.concatenate(parts)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on, in as few bytes each as the largest one takes; the first byte tells how many."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    buffer = memoryview(packed.as_buffer())
    return np.frombuffer(buffer, f"u{buffer[0]}", offset=1)


def _tokens(tokens: Ragged, sizes: np.ndarray, side: str) -> pd.DataFrame:
    """All tokens in order: the number of their text, and where in all texts they start."""
    end = np.cumsum(sizes[tokens.flat])
    return pd.DataFrame({"text": np.repeat(np.arange(len(tokens.sizes)), tokens.sizes), "at": end - sizes[tokens.flat], side: np.arange(len(end))})


def _spell(a: Ragged, b: Ragged, a_sizes: np.ndarray, b_sizes: np.ndarray, group_cuts: np.ndarray) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2;``, written for all texts at a time."""
    first = np.concatenate([np.cumsum(b_sizes) - b_sizes, [len(b.flat)]])  # tokens of the second side before each group
    group_a, group_b = np.repeat(np.arange(len(a_sizes)), a_sizes), np.repeat(np.arange(len(b_sizes)), b_sizes)
    place = np.concatenate([np.arange(len(a.flat)) + first[group_a], np.arange(len(b.flat)) + np.cumsum(a_sizes)[group_b]])
    ids, marks = np.empty(len(place), np.int64), np.full(len(place), ord(","), np.uint8)
    ids[place] = np.concatenate([a.flat, b.flat])
    ends = np.cumsum(a_sizes + b_sizes)
    marks[ends - b_sizes - 1], marks[ends - 1] = ord("|"), ord(";")
    width = len(str(ids.max(initial=0)))
    digits = ids[:, None] // 10 ** np.arange(width - 1, -1, -1)
    shown = np.column_stack([digits > 0, np.ones(len(ids), bool)])
    shown[:, width - 1] = True
    written = np.column_stack([(digits % 10 + ord("0")).astype(np.uint8), marks])[shown].tobytes()
    token_ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])
    cuts = token_ends[np.concatenate([[0], ends])[group_cuts]].tolist()
    return [written[x:y] for x, y in zip(cuts, cuts[1:])]


class Aligner:
    def __init__(self, first: str, second: bytes):
        self.a, self.b = ByteLevel(first), Pieces(second)
        self.a_bytes, self.b_bytes = (np.array([len(x) for x in side.bytes]) for side in (self.a, self.b))

    def _encode(self, texts: list[str], apart: np.ndarray) -> tuple[Ragged, Ragged]:
        """Ids on both sides. Texts are read together by the first tokenizer, but nothing follows those that are ``apart``."""
        cuts = np.union1d(np.flatnonzero(apart) + 1, [0, len(texts)]).tolist()
        read = self.a.encode(["".join(texts[x:y]) for x, y in zip(cuts, cuts[1:])])
        a = np.fromiter(chain.from_iterable(read), np.int64)
        ends = np.cumsum([len(t.encode()) for t in texts])
        a_cuts = np.concatenate([[0], np.searchsorted(np.cumsum(self.a_bytes[a]), ends, "right")])
        found = self.b.encode(texts)
        return Ragged(a, a_cuts), Ragged(np.fromiter(chain.from_iterable(found), np.int64), np.concatenate([[0], np.cumsum([len(f) for f in found])]))

    def align(self, words: Words) -> tuple[Aligned, np.ndarray, np.ndarray]:
        """The alignments of the different stretches among ``words``, which one each word has, and which are spelled differently by a side."""
        _, first, which = np.unique(_hashes(words), return_index=True, return_inverse=True)
        raw = words.data.tobytes()
        parts = [self._align_some(words, raw, first[at : at + TOGETHER]) for at in range(0, len(first), TOGETHER)]
        joined = [Ragged.join(getattr(aligned, name) for aligned, _ in parts) for name in Aligned._fields[:-1]]
        texts = [text for aligned, _ in parts for text in aligned.texts]
        return Aligned(*joined, texts), which, np.concatenate([np.zeros(0, bool), *(bad for _, bad in parts)])

    def _align_some(self, words: Words, raw: bytes, first: np.ndarray) -> tuple[Aligned, np.ndarray]:
        spelled = [raw[x:y] for x, y in zip(words.start[first].tolist(), words.end[first].tolist())]
        texts = [x.decode(errors="replace") for x in spelled]
        a, b = self._encode(texts, ~_visible(words.data, words.end[first]))
        bad = np.zeros(len(texts), bool)
        whole = b"".join(spelled)
        if not all(b"".join(map(side.bytes.__getitem__, ids.flat.tolist())) == whole for side, ids in ((self.a, a), (self.b, b))):
            for side, ids in ((self.a, a), (self.b, b)):
                flat, cuts = ids.flat.tolist(), ids.cuts.tolist()
                bad |= [b"".join(map(side.bytes.__getitem__, flat[x:y])) != text for x, y, text in zip(cuts, cuts[1:], spelled)]
            a, b = (Ragged(ids.flat[np.repeat(~bad, ids.sizes)], np.concatenate([[0], np.cumsum(np.where(bad, 0, ids.sizes))])) for ids in (a, b))
        return self._align(a, b), bad

    def _align(self, a: Ragged, b: Ragged) -> Aligned:
        """The alignment of texts from their ids on both sides, which spell the same bytes."""
        left, right = _tokens(a, self.a_bytes, "a"), _tokens(b, self.b_bytes, "b")
        covering = [pd.merge_asof(x, y, on="at", by="text")[["text", "a", "b"]] for x, y in ((left, right), (right, left))]
        links = pd.concat(covering).drop_duplicates(["a", "b"]).sort_values(["a", "b"])
        codes = a.flat[links["a"]] * PAIR + b.flat[links["b"]]
        numbers = np.arange(len(a.sizes) + 1)
        a_ends, b_ends = np.cumsum(self.a_bytes[a.flat]), np.cumsum(self.b_bytes[b.flat])
        together = np.intersect1d(a_ends, b_ends, assume_unique=True)
        sizes = [np.diff(np.searchsorted(ends, together) + 1, prepend=0) for ends in (a_ends, b_ends)]
        cuts = np.searchsorted(left["text"].to_numpy()[np.cumsum(sizes[0]) - 1], numbers)
        return Aligned(a, b, *(Ragged(x, cuts) for x in sizes), Ragged(codes, np.searchsorted(links["text"], numbers)), _spell(a, b, *sizes, cuts))


@lru_cache(1)
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def _files(docs: DataFrame, byte_level: str, pieces: str):
    with open(byte_level, encoding="utf-8") as f, open(pieces, "rb") as g:
        return docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))


def _aligned_slices(batches: Iterator[pa.RecordBatch], files) -> Iterator[tuple[pa.Array, Aligned, Ragged]]:
    """For each slice of documents their ids, the alignments of its different stretches, and which ones each document has.

    A document with a stretch that a side spells differently has none.
    """
    aligner = _aligner(*files.value)
    for batch in batches:
        for start, stop, data, offsets in slices(batch.column("text"), SLICE):
            words = stretches(data, offsets)
            aligned, which, bad = aligner.align(words)
            uses = Ragged(which, words.first)
            if bad.any():
                stay = text_sums(bad[which].astype(np.int64), words.first) == 0
                uses = Ragged(which[np.repeat(stay, words.counts)], np.concatenate([[0], np.cumsum(np.where(stay, words.counts, 0))]))
            yield batch.column("id").slice(start, stop - start), aligned, uses


def token_groups(docs: DataFrame, byte_level: str, pieces: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, its ids on both sides (``a``, ``b``) and how many of each are in each group (``a_sizes``, ``b_sizes``)."""
    files = _files(docs, byte_level, pieces)
    docs = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    names = Aligned._fields[:4]

    def run(batches):
        for ids, aligned, uses in _aligned_slices(batches, files):
            lists = [getattr(aligned, name).take(uses.flat) for name in names]
            arrays = [pa.ListArray.from_arrays(x.cuts[uses.cuts].astype(np.int32), pa.array(x.flat.astype(np.int32))) for x in lists]
            yield pa.RecordBatch.from_arrays([ids, *arrays], ["id", *names])

    return docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, " + ", ".join(f"{name} array<int>" for name in names))


def _encoded(docs: DataFrame, files) -> DataFrame:
    """One row per slice of documents.

    ``codes`` are its different pairs of ids and ``weights`` how often each is linked.
    ``pairs`` are the pairs of one stretch after the other, as places in ``codes``, and
    ``pair_sizes`` how many each stretch has; ``uses`` are the stretches of one document after
    the other, and ``use_sizes`` how many each document has. These are packed numbers in
    binary columns, which Spark moves as they are.
    """
    kind = dict(docs.dtypes)["id"]
    long_lists = ("n_a", "n_b", "n_groups", "n_links", "codes", "weights")
    binary = ("use_sizes", "uses", "pair_sizes", "pairs")

    def run(batches):
        slice_number = TaskContext.get().partitionId() << 32
        for ids, aligned, uses in _aligned_slices(batches, files):
            links, which = aligned.links, uses.flat
            codes, places = np.unique(links.flat, return_inverse=True)
            weights = np.bincount(places, np.repeat(np.bincount(which, minlength=len(links.sizes)), links.sizes), len(codes))
            spelled, used = aligned.texts, which.tolist()
            groups = [b"".join([spelled[i] for i in used[x:y]])[:-1] for x, y in zip(uses.cuts.tolist(), uses.cuts[1:].tolist())]
            counts = [text_sums(x.sizes[which], uses.cuts) for x in (aligned.a, aligned.b, aligned.a_sizes, links)]
            lists = {
                "digests": (pa.string(), [hashlib.sha256(g).hexdigest() if g else "" for g in groups]),
                **{name: (pa.int64(), x) for name, x in zip(long_lists, [*counts, codes, weights.astype(np.int64)])},
            }
            packed = [pa.array([_packed(x)], pa.binary()) for x in (uses.sizes, which, links.sizes, places)]
            arrays = [pa.ListArray.from_arrays([0, len(x)], pa.array(x).cast(kind)) for kind, x in lists.values()]
            yield pa.RecordBatch.from_arrays([pa.array([slice_number]), pa.ListArray.from_arrays([0, len(ids)], ids), *arrays, *packed], ["slice", "ids", *lists, *binary])
            slice_number += 1

    schema = f"slice long, ids array<{kind}>, digests array<string>, "
    schema += ", ".join([*(f"{n} array<long>" for n in long_lists), *(f"{n} binary" for n in binary)])
    return docs.mapInArrow(run, schema)


def agreement(docs: DataFrame, byte_level: str, pieces: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how its tokens on both sides agree, and how usual its links are in the corpus.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are its numbers of tokens, groups and
    links. ``n_best`` counts the links whose pair of ids is linked as often as any
    with the same second id; ``count_sum`` adds up how often each link's pair is linked.
    ``groups_sha256`` is the digest of the groups, as ``a1,a2|b1;a3|b2``.
    """
    files = _files(docs, byte_level, pieces)
    docs = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    encoded = keep(_encoded(docs, files))
    pairs = encoded.select("slice", F.posexplode(F.arrays_zip("codes", "weights")).alias("place", "pair"))
    counts = pairs.groupBy(F.col("pair.codes").alias("code")).agg(F.sum("pair.weights").alias("n"))
    # At most as many rows share a second id as there are first ids.
    same = Window.partitionBy(F.col("code") % PAIR)
    counts = keep(counts.withColumn("best", (F.col("n") == F.max("n").over(same)).cast("int")))
    tasks = 1 + encoded.count() // SLICES_PER_TASK
    needed = encoded.select("slice", F.posexplode("codes").alias("place", "code")).join(counts, "code").repartition(tasks, "slice")
    sums = needed.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("of"))
    both = encoded.drop("codes", "weights").repartition(tasks, "slice").join(sums.select("slice", "of.n", "of.best"), "slice", "left")
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                cuts = lambda name: np.concatenate([[0], np.cumsum(_unpacked(row[name]), dtype=np.int64)])
                known = [np.asarray(row[name].values).astype(np.int64) if row[name].is_valid else np.empty(0, np.int64) for name in ("best", "n")]
                by_stretch = [text_sums(x[_unpacked(row["pairs"])], cuts("pair_sizes")) for x in known]
                sums = [text_sums(x[_unpacked(row["uses"])], cuts("use_sizes")) for x in by_stretch]
                arrays = [row["ids"].values, *(row[name].values for name in columns[:4]), *map(pa.array, sums), row["digests"].values]
                yield pa.RecordBatch.from_arrays(arrays, ["id", *columns, "groups_sha256"])

    return both.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, " + ", ".join(f"{c} long" for c in columns) + ", groups_sha256 string")
