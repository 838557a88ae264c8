"""Secrets in whole texts: known shapes, and literals assigned to sensitive names.

Three shapes are searched for everywhere: a value given to a name such as
``password`` or ``api_key``, an access key, and a long hexadecimal string.

Besides, texts are read as source code or configuration: assignments of all
common kinds (``name = "..."``, ``name: ...``, ``"name": "..."``, ``NAME=...``)
become pairs of a name and an expression of literals and other names. Names
stand for the value they were last given, so a literal is traced through
constants and sums to the names it ends up in. It counts as a secret when the
most sensitive of these names and the literal's own looks score high enough.

Spans are in code points, with the end exclusive. Null texts count as empty.
Repeated rows are scanned each, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "named")

ASSIGN = re.compile(rb"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")  # a run of these characters is one match, so short runs need no check
ASSIGN_LEAST, ACCESS_LEAST = 6, 20
HINTS = (b"passw", b"secret", b"token", b"api")

#: An assignment: the name, then a quoted string, a number, or a bare value or name, joined by + to more of them.
TERM = rb"""(?:"(?:\\.|[^"\\\n])*"|'(?:\\.|[^'\\\n])*'|[^\s"',;(){}\[\]+#]+)"""
PAIR = re.compile(rb"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*+)["']?[ \t]*+(?:=>|:=|[:=])[ \t]*(""" + TERM + rb"""(?:[ \t]*\+[ \t]*""" + TERM + rb""")*)""")
TERMS = re.compile(TERM)
NAME = re.compile(rb"[A-Za-z_$][\w.$]*")

#: How strongly a part of a name speaks for a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0, "privatekey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.8, "auth": 0.8, "key": 0.8, "dsn": 0.8}
#: Names made of these alone hold words more often than secrets; their values count only with digits.
LOOKUPS = {"", "key", "primary", "foreign", "sort", "partition", "group", "index", "row", "column", "cache", "lookup", "map", "dict"}
#: Values that stand in for a secret.
PLACEHOLDERS = re.compile(rb"(?i)^(?:none|null|nil|true|false|changeme|example|test|todo|undefined|x+|\*+|<.*>|\$\{.*|%.*%)$")
#: The weakest name reaches it with 16 random hexadecimal digits.
LEAST_SCORE = 0.5
#: How many of a value's first bytes are compared with placeholders.
HEAD = 16


def name_score(name: bytes) -> float:
    """The largest score of a name's parts, split at punctuation and capitals; an API or private key counts as one part."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.decode("ascii", "replace")).lower()
    parts = re.split(r"[^a-z0-9]+", re.sub(r"(api|private)[_-]key", r"\1key", parts))
    return max((SENSITIVE.get(p, 0.0) for p in parts), default=0.0)


def names_a_lookup(name: bytes) -> bool:
    """Whether a name speaks of keys of tables and mappings, such as ``key`` alone or ``primary_key``."""
    parts = re.split(r"[^a-z0-9]+", re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.decode("ascii", "replace")).lower())
    return "key" in parts and all(p in LOOKUPS for p in parts)


class Value:
    """What a name stands for: literals (byte spans) and other values in a row, and which bytes these make together.

    Other values are referred to, not copied, so sums of sums stay small.
    """

    __slots__ = ("parts", "counts", "size", "head", "last", "found")

    def __init__(self, text: bytes, parts: list[tuple[int, int] | Value]):
        self.parts, self.counts, self.size, self.head, self.last, self.found = parts, Counter(), 0, b"", b"", False
        for part in parts:
            if isinstance(part, Value):
                counts, size, head, last = part.counts, part.size, part.head, part.last
            else:
                literal = text[slice(*part)]
                counts, size, head, last = Counter(literal), len(literal), literal[:HEAD], literal[-1:]
            self.counts.update(counts)
            if self.size + size > 1 << 60:  # sums that double again and again: only the shares matter
                self.counts = Counter({byte: max(1, n >> 30) for byte, n in self.counts.items()})
                self.size, size = self.counts.total(), 0
            self.size, self.head, self.last = self.size + size, (self.head + head)[:HEAD] if self.size < HEAD else self.head, last or self.last

    def score(self) -> float:
        """Between 0 and 1: how much it looks drawn at random, by its length and the variety of its characters; spaces count as such."""
        shown = self.head if self.size <= HEAD else self.head + b" " + self.last
        if self.size < ASSIGN_LEAST or PLACEHOLDERS.match(shown):
            return 0.0
        bits = -sum(c / self.size * math.log2(c / self.size) for c in self.counts.values())
        characters = bytes(self.counts)
        mixed = sum(bool(re.search(p, characters)) for p in (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[^A-Za-z0-9]"))
        return min(1.0, bits / 4) * (0.6 + 0.2 * min(2, mixed - 1))

    def has_digits(self) -> bool:
        return any(digit in self.counts for digit in b"0123456789")

    def literals(self) -> list[tuple[int, int]]:
        """Spans of all its literals, without those of values that were asked before."""
        out, left = [], [self]
        while left:
            value = left.pop()
            if not value.found:
                value.found = True
                for part in value.parts:
                    (left if isinstance(part, Value) else out).append(part)
        return out


def named_literals(text: bytes) -> list[tuple[int, int]]:
    """Byte spans of literals that reach a sensitive name."""
    values: dict[bytes, Value] = {}
    found: set[tuple[int, int]] = set()
    for pair in PAIR.finditer(text):
        name, parts = pair[1], []
        for term in TERMS.finditer(text, pair.start(2), pair.end(2)):
            start, end = term.span()
            if text[start] in b"\"'":
                parts.append((start + 1, end - 1))
            elif (known := values.get(term[0])) is not None:
                parts.append(known)
            elif not (NAME.fullmatch(term[0]) and b"." in term[0]):
                parts.append((start, end))
        values[name] = value = Value(text, parts)
        if (weight := name_score(name)) and weight * value.score() >= LEAST_SCORE and (value.has_digits() or not names_a_lookup(name)):
            found.update(value.literals())
    return sorted(found)


def spans(text: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in bytes of all findings, in order; kinds count as in ``KINDS``."""
    found = []
    lower = text.lower()
    if any(h in lower for h in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_LEAST]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if b"=" in text or b":" in text:
        found += [(a, 3, b) for a, b in named_literals(text) if not any(s <= a and b <= e for s, _, e in found)]
    return sorted(found)


def _in_code_points(text: bytes, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    if not found or text.isascii():
        return found
    place, last, count = {}, 0, 0
    for at in sorted({x for s, _, e in found for x in (s, e)}):
        count += len(text[last:at].decode())
        place[at], last = count, at
    return [(place[s], kind, place[e]) for s, kind, e in found]


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, numbers of findings by shape, a digest of these and all spans as ``kind:start:end``."""

    def run(batches):
        for batch in batches:
            rows = []
            for value in batch.column("text").cast(pa.binary()):
                value = value.as_py() or b""
                found = _in_code_points(value, spans(value))
                shown = [(kind, f"{KINDS[kind]}:{s}:{e}") for s, kind, e in found]
                count = Counter(kind for kind, _ in shown)
                base = hashlib.sha256(",".join(x for kind, x in shown if kind < 3).encode()).hexdigest()
                rows.append((count[0], count[1], count[2], base, ",".join(x for _, x in shown), count[3]))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_named"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_named long")
