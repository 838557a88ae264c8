"""The language of whole texts, by a string kernel.

A text is the set of byte sequences of one to three letters that occur in it
(A-Z in lower case, other ASCII characters as a space). The kernel of two texts
is the number of sequences they share over the geometric mean of their numbers.
Nyström landmarks, drawn from labelled documents, turn kernels into features,
on which kernel ridge regression learns each language against the rest.

The classifier is fitted on a bounded sample: about ``SAMPLE`` documents of each
label, drawn by a hash of the id, so that any size of corpus gives one model of
the same size. Every document is classified by its whole text. Texts that are
null or hold no letter are ``und`` with score 0, as are all when no document is
labelled. Only the id, text and label columns are read. Repeated rows are classified
each, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import slices

#: Labelled documents of each language to learn from, and landmarks among all of them.
SAMPLE, LANDMARKS = 300, 128
RIDGE, SHARPNESS = 0.1, 4.0
LONGEST = 3

#: Separators are 0, letters 1 to 26, bytes of other characters 27 and up.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_BASE = 155


def _grams(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For lengths 1, 2, 3: the code of the sequence that starts at each byte; -1 where it leaves the text."""
    symbols = _SYMBOL[data]
    out, code = [], symbols.copy()
    for n in range(1, LONGEST + 1):
        if n > 1:
            code = code[:-1] * _BASE + symbols[n - 1 :] if len(code) > 1 else code[:0]
        shown = code + np.int32(sum(_BASE**i for i in range(1, n)))
        for back in range(1, n):
            ends = offsets[1:] - back
            shown[ends[(ends >= 0) & (ends < len(shown))]] = -1
        out.append(shown)
    return out


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode())


@dataclass
class LanguageModel:
    """Landmarks' sequences (``codes``, and which landmark has which) and weights of each language."""

    labels: list[str]
    codes: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernels(self, present: np.ndarray) -> np.ndarray:
        norm = np.sqrt(np.maximum(1, present.sum(axis=1)))[:, None] * np.sqrt(np.maximum(1, self.landmarks.sum(axis=1)))
        return present @ self.landmarks.T / norm

    def predict(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best label's index and its share of all labels' exponential scores."""
        scores = np.exp(SHARPNESS * (self.kernels(present) @ self.weights))
        return scores.argmax(axis=1), scores.max(axis=1) / scores.sum(axis=1)


def fit(texts: list[np.ndarray], labels: list[str]) -> LanguageModel:
    """A model from the distinct sequence codes of labelled texts."""
    names = sorted(set(labels))
    chosen = _spread(labels, LANDMARKS)
    codes = np.unique(np.concatenate([texts[i] for i in chosen])) if chosen else np.empty(0, np.int32)
    present = np.zeros((len(texts), len(codes)), np.float32)
    for row, found in zip(present, texts):
        row[np.searchsorted(codes, np.intersect1d(found, codes))] = 1
    model = LanguageModel(names, codes, present[chosen], np.zeros((len(chosen), len(names)), np.float32))
    if names:
        values, vectors = np.linalg.eigh(model.kernels(model.landmarks).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-6))
        features = model.kernels(present) @ root
        target = np.where(np.array(labels)[:, None] == np.array(names), 1.0, -1.0)
        size = np.array([labels.count(x) for x in labels], float)[:, None]  # languages count alike
        gram = features.T @ (features / size) * len(labels) / len(names)
        solved = np.linalg.solve(gram + RIDGE * np.eye(len(gram)), features.T @ (target / size) * len(labels) / len(names))
        model.weights = (root @ solved).astype(np.float32)
    return model


def _spread(labels: list[str], most: int) -> list[int]:
    """Up to ``most`` places, taking the labels in turn."""
    turn = pd.Series(labels, dtype=object).groupby(labels).cumcount() if labels else pd.Series(dtype=int)
    return list(np.argsort(turn.to_numpy(), kind="stable")[:most])


def train(docs: DataFrame, id: str = "doc_id", text: str = "text", label: str = "lang") -> LanguageModel:
    """A model learnt from the documents that have a text and a label."""
    docs = docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"), F.col(label).alias("label")).where("text is not null and label is not null")
    counts = {r["label"]: r["count"] for r in docs.groupBy("label").count().collect()}  # one row per language
    draw = (F.shiftrightunsigned(F.xxhash64("id", "text"), 11) / F.lit(2.0**53)).alias("draw")
    chance = F.coalesce(*[F.when(F.col("label") == k, F.lit(SAMPLE / n)) for k, n in counts.items()], F.lit(0.0))

    def run(batches):
        for batch in batches:
            for i, (_, _, data, offsets) in enumerate(slices(batch.column("text"), 1)):
                found = np.unique(np.concatenate(_grams(data, offsets)))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(i, 1), pa.array([found[found >= 0]], pa.list_(pa.int32()))], ["label", "codes"])

    sample = docs.where(draw < chance).select("label", "text").mapInArrow(run, "label string, codes array<int>").collect()
    sample.sort(key=lambda r: (r["label"], len(r["codes"]), r["codes"]))
    return fit([np.array(r["codes"], np.int32) for r in sample], [r["label"] for r in sample])


def classify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added; columns already named so are replaced."""
    docs = docs.drop("lang_pred", "score")
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def run(batches):
        model = shared.value
        column = np.full(sum(_BASE**n for n in range(1, LONGEST + 1)) + 1, len(model.codes), np.int32)
        column[model.codes] = np.arange(len(model.codes))
        for batch in batches:
            names, scores = [], []
            for start, stop, data, offsets in slices(batch.column(at), 1 << 19):
                owner = np.repeat(np.arange(stop - start, dtype=np.int32), np.diff(offsets))
                present = np.zeros((stop - start, len(model.codes) + 1), np.float32)
                for codes in _grams(data, offsets):
                    present[owner[: len(codes)], column[codes]] = 1
                letters = np.bincount(owner, (_SYMBOL[data] > 0) & (data < 128), stop - start) > 0
                for i in np.flatnonzero(~letters):
                    letters[i] = _has_letter(data[offsets[i] : offsets[i + 1]].tobytes())
                if model.labels:
                    best, score = model.predict(present[:, :-1])
                    names += [model.labels[b] if x else "und" for b, x in zip(best, letters)]
                    scores += np.where(letters, score, 0).tolist()
                else:
                    names += ["und"] * (stop - start)
                    scores += [0.0] * (stop - start)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def held_out(id: Column, parts: int) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id as text leaves 2 modulo ``parts``; null ids are not."""
    return F.crc32(F.coalesce(id.cast("string"), F.lit("")).cast("binary")) % parts == 2


def drop_unidentified(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the texts that are in no language: null or without any letter, whether documents are labelled or not."""
    return docs.where(docs[text].rlike(r"\p{L}"))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", label: str = "lang") -> DataFrame:
    """``docs`` without the texts that are in no language; where ``label`` is missing, it is the language that the model tells.

    A model that has learnt no language leaves labels as they are.
    """
    if not model.labels:
        return drop_unidentified(docs, text)
    others = F.struct(*(docs[c] for c in docs.columns if c != text)).alias("others")
    told = classify(docs.select(others, text), model, text).where("lang_pred != 'und'")
    columns = {c: F.col(text) if c == text else F.col("others")[c] for c in docs.columns}
    columns[label] = F.coalesce(columns[label], "lang_pred")
    return told.select(*(c.alias(name) for name, c in columns.items()))
