"""Token counts of whole texts under a byte-pair tokenizer file, without building the tokens.

No token of such a tokenizer spans ASCII white space, so a text's count is the
sum over its words, and a word is worked out once. The tokenizer file's own
normalizer and splitter cut new words into pieces. The pieces' symbols lie in
one ragged array; in every round each piece applies its pair of lowest rank
wherever it occurs, until no pair of any piece can merge. The symbols left are
the tokens.

Strings of special tokens inside a text count as the tokenizer library treats
them by default: one token each. Null texts count as empty and have none.
Repeated rows are counted each, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.texts import Memo, slices, split_words, text_sums

NO_RANK = np.iinfo(np.int64).max


class PairMerger:
    """Counts the tokens of words from the merges of a tokenizer file (its JSON text)."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        spec = json.loads(content)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair merges are supported")
        self.specials = [t["content"].encode() for t in spec["added_tokens"]]
        vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.ids = {token: i for token, i in vocab.items() if len(token.removesuffix(self.suffix) or token) == 1}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.pieces: dict[str, int] = {}

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each word."""
        special = [any(s in w for s in self.specials) for w in words]
        plain, starts, at = [], [], 0
        for word, odd in zip(words, special):
            text = "" if odd else word.decode()
            text = text.lower() if text.isascii() and self.lowers else self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            plain.append(text)
            starts.append(at)
            at += len(text) + 1
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(plain))
        new = {p for p, _ in pieces if p not in self.pieces}
        if len(self.pieces) > 1 << 20:
            self.pieces, new = {}, {p for p, _ in pieces}
        self.pieces.update(zip(new, self._merge(list(new)).tolist()))
        owner = np.searchsorted(starts, [span[0] for _, span in pieces], "right") - 1
        counts = np.bincount(owner, [self.pieces[p] for p, _ in pieces], len(words)).astype(np.int64) if pieces else np.zeros(len(words), np.int64)
        for i in np.flatnonzero(special):
            counts[i] = len(self.tokenizer.encode(words[i].decode(), add_special_tokens=False).ids)
        return counts

    @property
    def lowers(self) -> bool:
        """Whether the normalizer does to an ASCII word just what ``str.lower`` does."""
        if not hasattr(self, "_lowers"):
            sample = "".join(map(chr, range(33, 127)))
            self._lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str(sample) == sample.lower()
        return self._lowers

    def _merge(self, pieces: list[str]) -> np.ndarray:
        """The number of symbols left of each piece when no merge applies any more."""
        left = np.zeros(len(pieces), np.int64)
        if not pieces:
            return left
        symbols = np.array([self.ids[s] for p in pieces for s in (*p[:-1], p[-1] + self.suffix)], np.int64)
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        while len(symbols):
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where((self.keys[at] == keys) & (piece[:-1] == piece[1:]), self.order[at], NO_RANK)
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            sizes = np.diff(starts, append=len(piece))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            left[piece[starts[done]]] = sizes[done]
            merge = (rank == np.repeat(lowest, sizes)) & (rank < NO_RANK)
            # Of overlapping pairs, as in "aaa", every second one merges, from the left.
            run = np.flatnonzero(merge & ~np.concatenate([[False], merge[:-1]]))
            where = np.flatnonzero(merge)
            where = where[(where - run[np.searchsorted(run, where, "right") - 1]) % 2 == 0]
            symbols[where] = self.merged[rank[where]]
            stay = np.repeat(~done, sizes)
            stay[where + 1] = False
            symbols, piece = symbols[stay], piece[stay]
        return left


@lru_cache(2)
def _merger(content: str) -> PairMerger:
    return PairMerger(content)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens and over_limit, under the tokenizer file at ``tokenizer``."""
    with open(tokenizer, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        merger, memo = _merger(content.value), Memo()
        for batch in batches:
            for start, stop, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets, lower=False)
                counts = text_sums(memo.of(words, merger.count), words.first)
                own = batch.column("id").slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([own, pa.array(np.diff(offsets)), pa.array(counts)], ["id", "n_bytes", "n_tokens"])

    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    counted = docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
