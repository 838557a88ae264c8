"""Encoding texts as the pieces of a SentencePiece vocabulary made by pair merging, and decoding them.

The ids are those of the library. A text starts as single characters; of all
neighbours that form a piece together, those with the best score merge, until none do.

Words are merged all at a time. A giant stretch without spaces can't be merged in one go
in bounded memory, so it is cut into chunks, which are worked out side by side:

* Two pieces may follow each other exactly if merging their joined text gives back these
  two. Only one row of pieces spells a text with all neighbours permitted.
* The state at a chunk's boundary is the piece that ends there or reaches across it. A
  chunk gives a matrix that says which state at its start can lead to which one at
  its end: 0 if it can, ``NEVER`` if not.
* The matrices are combined associatively, as products with (max, +) in place of
  (+, *), which fixes the state at every boundary. Each chunk is then traced back on its own.

No piece holds a space after another character, so the start of a word is a boundary
with one state only. Words of ordinary texts are therefore chunks by themselves, and equal ones
are worked out once.

Characters outside the vocabulary become its byte pieces. Null texts count as
empty and have no pieces. Repeated rows are encoded each, and an empty table gives an
empty result. Decoding gives the text back exactly, except that the mark U+2581, which
stands for a space in the vocabulary, comes back as a space.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wardstats.llm.texts import Sequences, Words, slices

#: Characters from which on a stretch without spaces is cut into chunks, and characters in a chunk.
LONG, CHUNK = 4096, 512
#: Characters merged at a time.
PART = 1 << 17
SPACE = "▁"
NEVER = -1e30
NO_RANK = np.iinfo(np.int64).max

State = tuple[int, int]


class Vocabulary:
    """The pieces of a SentencePiece model file (its bytes) and the merges that form them."""

    def __init__(self, content: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        if model.normalize("A  b\nﬁ ") != f"{SPACE}A{SPACE}{SPACE}b\nﬁ{SPACE}":
            raise ValueError("only vocabularies that leave texts unchanged are supported")
        size = model.get_piece_size()
        self.bytes = [b""] * size
        self.byte_ids = np.full(256, model.unk_id(), np.int64)
        self.ids: dict[str, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece.replace(SPACE, " ")] = i
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.longest = max(map(len, self.ids))
        self.characters = np.full(0x110000, -1, np.int64)
        pairs = []
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, i))
        keys, merged = np.array(sorted(pairs), np.int64).T
        self.keys, self.merged = keys, merged
        scores = np.array([model.get_score(i) for i in range(size)])
        #: Pieces with better scores merge first.
        self.rank = np.empty(size, np.int64)
        self.rank[np.argsort(-scores, kind="stable")] = np.arange(size)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two pieces form, or -1."""
        keys = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -1)


class Encoder:
    def __init__(self, content: bytes):
        self.vocabulary = Vocabulary(content)
        self._permitted: dict[tuple[int, int], bool] = {}

    def merge(self, texts: list[str], last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All texts' pieces in order (-1 for characters outside the vocabulary) and the number of each one's text.

        ``last`` receives the two pieces that each text consisted of before it became one.
        """
        v = self.vocabulary
        symbols = v.characters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        done_symbols, done_text = [], []
        while len(symbols):
            merged = np.append(v.merge_of(symbols[:-1], symbols[1:]), -1)
            merged[:-1][text[:-1] != text[1:]] = -1
            rank = np.where(merged >= 0, v.rank[merged], NO_RANK)
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            sizes = np.diff(starts, append=len(text))
            lowest = np.minimum.reduceat(rank, starts)
            done = np.repeat(lowest == NO_RANK, sizes)
            done_symbols.append(symbols[done])
            done_text.append(text[done])
            if last is not None:
                two = starts[(sizes == 2) & (lowest < NO_RANK)]
                last[text[two]] = np.column_stack([symbols[two], symbols[two + 1]])
            merge = (rank == np.repeat(lowest, sizes)) & ~done
            # Of overlapping pairs, as in "aaa", every second one merges, from the left.
            run = np.flatnonzero(merge & ~np.concatenate([[False], merge[:-1]]))
            where = np.flatnonzero(merge)
            where = where[(where - run[np.searchsorted(run, where, "right") - 1]) % 2 == 0]
            symbols[where] = merged[where]
            stay = ~done
            stay[where + 1] = False
            symbols, text = symbols[stay], text[stay]
        if not done_text:
            return symbols, text
        symbols, text = np.concatenate(done_symbols), np.concatenate(done_text)
        order = np.argsort(text, kind="stable")
        return symbols[order], text[order]

    @cached_property
    def halves(self) -> np.ndarray:
        """The two pieces that merge last into each piece; -1 for single characters."""
        v = self.vocabulary
        pieces, last = list(v.ids), np.full((len(v.ids), 2), -1)
        self.merge(pieces, last)
        halves = np.full((len(v.bytes), 2), -1)
        halves[[v.ids[p] for p in pieces]] = last
        return halves

    def permitted(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives back these two.

        Their merges are undone from the last one to the first. The two pieces that then
        meet must never form one that would have merged before.
        """
        if left < 0 or right < 0:
            return True
        known = self._permitted.get((left, right))
        if known is not None:
            return known
        v, key, limit = self.vocabulary, (left, right), NO_RANK
        when = lambda piece: int(v.rank[piece]) if self.halves[piece][0] >= 0 else -1
        fits = True
        while fits:
            merged = int(v.merge_of(np.array([left]), np.array([right]))[0])
            if merged >= 0 and v.rank[merged] < limit:
                fits = False
            elif when(left) > when(right):
                left, limit = int(self.halves[left][1]), when(left)
            elif when(right) >= 0:
                right, limit = int(self.halves[right][0]), when(right) + 1
            else:
                break
        self._permitted[key] = fits
        return fits

    def _pieces_at(self, text: str, start: int) -> list[State]:
        """Where each piece that starts at a place ends, and its id; -1 for a character outside the vocabulary."""
        v, found = self.vocabulary, []
        for end in range(start + 1, min(start + v.longest, len(text)) + 1):
            piece = v.ids.get(text[start:end])
            if piece is not None and (end == start + 1 or self.halves[piece][0] >= 0):
                found.append((end, piece))
        return found if found and found[0][0] == start + 1 else [(start + 1, -1), *found]

    def _states(self, text: str, boundary: int) -> list[State]:
        """All pieces that end at a boundary or reach across it, by end and id."""
        if boundary in (0, len(text)):
            return [(boundary, -1)]
        starts = range(max(0, boundary - self.vocabulary.longest), boundary)
        return sorted({state for start in starts for state in self._pieces_at(text, start) if state[0] >= boundary})

    def _follow(self, text: str, entry: State, end: int) -> dict[State, State]:
        """The state before each state that a chunk can reach from its entry."""
        before: dict[State, State] = {entry: entry}
        ending = {entry[0]: [entry]}
        for place in range(entry[0], end):
            for state in ending.get(place, ()):
                for after in self._pieces_at(text, place):
                    if after not in before and (state[0] == 0 or self.permitted(state[1], after[1])):
                        before[after] = state
                        ending.setdefault(after[0], []).append(after)
        return before

    def scan(self, text: str) -> np.ndarray:
        """The pieces of a long text: every chunk's transfer matrix, the states at all boundaries, then each chunk's own path."""
        bounds = [*range(0, len(text), CHUNK), len(text)]
        states = [self._states(text, b) for b in bounds]
        most = max(map(len, states))
        matrices = np.full((len(bounds) - 1, most, most), NEVER)
        for i, end in enumerate(bounds[1:]):
            for a, entry in enumerate(states[i]):
                reached = self._follow(text, entry, end)
                if end == len(text):
                    matrices[i, a, 0] = 0 if any(s[0] == end for s in reached) else NEVER
                else:
                    matrices[i, a, [b for b, s in enumerate(states[i + 1]) if s in reached]] = 0
        path, found = boundary_states(matrices), []
        for i, end in enumerate(bounds[1:]):
            entry = states[i][path[i]]
            before = self._follow(text, entry, end)
            state = states[i + 1][path[i + 1]] if end < len(text) else next(s for s in before if s[0] == end)
            part = []
            while state != entry:
                part.append(state[1])
                state = before[state]
            found += reversed(part)
        return np.array(found, np.int64)

    def _with_bytes(self, symbols: np.ndarray, text: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids with those of bytes in place of each character outside the vocabulary."""
        unknown = np.flatnonzero(symbols < 0)
        if not len(unknown):
            return symbols, text
        v = self.vocabulary
        missing = [c.encode() for i in np.unique(text[unknown]).tolist() for c in texts[i] if v.characters[ord(c)] < 0]
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] = [len(c) for c in missing]
        out = np.repeat(symbols, sizes)
        out[out < 0] = v.byte_ids[np.frombuffer(b"".join(missing), np.uint8)]
        return out, np.repeat(text, sizes)

    def encode(self, stretches: list[bytes]) -> list[np.ndarray]:
        """The ids of each stretch."""
        texts = [s.decode(errors="replace") for s in stretches]
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(texts)
        part, size = [], 0
        for i, text in enumerate(texts):
            if len(text) >= LONG:
                symbols = self.scan(text)
                out[i] = self._with_bytes(symbols, np.zeros(len(symbols), np.int64), [text])[0]
            else:
                part.append(i)
                size += len(text)
            if part and (size >= PART or i == len(texts) - 1):
                chosen = [texts[k] for k in part]
                ids, text_of = self._with_bytes(*self.merge(chosen), chosen)
                for k, found in zip(part, np.split(ids, np.searchsorted(text_of, np.arange(1, len(part))))):
                    out[k] = found
                part, size = [], 0
        return out


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The (max, +) product of two stacks of transfer matrices."""
    return np.maximum((first[..., :, :, None] + second[..., None, :, :]).max(axis=-2), NEVER)


def boundary_states(matrices: np.ndarray) -> np.ndarray:
    """The best path's state at each chunk's start and after the last one, starting and ending in state 0.

    Neighbouring matrices are combined pair by pair up to one for the whole
    stretch; on the way down, each pair's middle state follows from its outer ones.
    """
    if len(matrices) == 1:
        return np.array([0, 0])
    levels = [matrices]
    while len(levels[-1]) > 1:
        m = levels[-1]
        paired = combine(m[:-1:2], m[1::2])
        levels.append(np.concatenate([paired, m[-1:]]) if len(m) % 2 else paired)
    states = np.array([0, 0])
    for m in reversed(levels[:-1]):
        n = len(m) // 2
        middle = (m[: 2 * n : 2][np.arange(n), states[:n]] + m[1 : 2 * n : 2][np.arange(n), :, states[1 : n + 1]]).argmax(axis=1)
        wider = np.zeros(len(m) + 1, np.int64)
        wider[0 : 2 * n : 2], wider[1 : 2 * n : 2] = states[:n], middle
        wider[2 * n :] = states[n:]
        states = wider
    return states


@lru_cache(2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(content)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Texts with a space put before each, cut before every space that follows another character."""
    full = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][full], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(full)])
    space = data == 32
    cut = space & ~np.concatenate([[False], space[:-1]])
    cut[offsets[:-1][full]] = True
    start = np.flatnonzero(cut)
    return Words(data, start, np.append(start[1:], len(data)) if len(start) else start, np.searchsorted(start, offsets))


def _encoded(batches, content: bytes, at: int):
    """For each slice of rows: the rows, their texts' bytes, and their ids with the number of ids up to each row."""
    known = Sequences(_encoder(content).encode)
    for batch in batches:
        for start, stop, data, offsets in slices(batch.column(at), 1 << 19):
            stretches = _stretches(data, offsets)
            ids, ends = known.of(stretches)
            yield batch.slice(start, stop - start), data, offsets, ids, ends[stretches.first]


class _Speller:
    """Piece ids back to bytes."""

    def __init__(self, content: bytes):
        table = _encoder(content).vocabulary.bytes
        self.sizes = np.array([len(b) for b in table])
        self.data, self.begin = np.frombuffer(b"".join(table), np.uint8), np.cumsum(self.sizes) - self.sizes

    def texts(self, ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        """The text of each row's ids, without the space put before it."""
        size = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        raw = self.data[np.arange(ends[-1]) + np.repeat(self.begin[ids] - ends[:-1], size)].tobytes()
        places = ends[cuts].tolist()
        return [raw[a + (b > a) : b] for a, b in zip(places, places[1:])]


def _content(docs: DataFrame, vocabulary: str):
    with open(vocabulary, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def _pieces(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(ids.astype(np.int32)))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "pieces") -> DataFrame:
    """``docs`` with the ids of each text's pieces under the model file at ``vocabulary``."""
    content, at = _content(docs, vocabulary), docs.columns.index(text)

    def run(batches):
        for rows, _, _, ids, cuts in _encoded(batches, content.value, at):
            yield pa.RecordBatch.from_arrays([*rows.columns, _pieces(ids, cuts)], [*rows.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, vocabulary: str, pieces: str = "pieces", name: str = "decoded") -> DataFrame:
    """``docs`` with the text that each row's piece ids stand for; null ids count as none."""
    content, at = _content(docs, vocabulary), docs.columns.index(pieces)

    def run(batches):
        speller = _Speller(content.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                column = rows.column(at)
                lengths = np.nan_to_num(pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
                texts = speller.texts(column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([t.decode(errors="replace") for t in texts], pa.string())], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.StringType())]))


def encode_exactly(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, with its ``pieces``, their number and whether they decode to the same text.

    Columns already named like those are replaced. Texts are decoded where they were encoded.
    """
    docs = docs.drop("pieces", "n_pieces", "exact")
    content, at = _content(docs, vocabulary), docs.columns.index(text)
    kept = [f for f in docs.schema.fields if f.name != text]

    def run(batches):
        speller = _Speller(content.value)
        for rows, data, offsets, ids, cuts in _encoded(batches, content.value, at):
            raw, places = data.tobytes(), offsets.tolist()
            exact = [raw[a:b] == found for a, b, found in zip(places, places[1:], speller.texts(ids, cuts))]
            columns = [rows.column(i) for i in range(rows.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, _pieces(ids, cuts), pa.array(np.diff(cuts)), pa.array(exact, pa.bool_())], [*(f.name for f in kept), "pieces", "n_pieces", "exact"])

    new = [T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("n_pieces", T.LongType()), T.StructField("exact", T.BooleanType())]
    return docs.mapInArrow(run, T.StructType([*kept, *new]))
