"""Alignment of two tokenizers against whole texts encoded by their libraries."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardstats.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _whole(text, a, b):
    """Ids and byte ranges of both sides, from the whole text at a time."""
    sides = []
    for side, given in ((a, " " + text), (b, " " + text)):
        ids = side.encode([given])[0]
        spelled = [side.bytes[i] for i in ids]
        if b"".join(spelled) != given.encode():
            return None
        ends = [sum(map(len, spelled[: k + 1])) for k in range(len(ids))]
        sides.append(list(zip(ids, [0, *ends], ends)))
    return sides


def test_agreement_equals_brute_force(spark, rows, files):
    draw = random.Random(2)
    odd = ["".join(draw.choice(["a", "the", " ", " ", "  ", "\n", "\t", "é", "\u00a0", "\u3000", "\u2009", "漢", "—", "'s", "12", "<|endoftext|>", "<s>", "<0x41>", "\x00", "\x1c", "\U0001f600"]) for _ in range(12)) for _ in range(300)]
    odd += ["a\u2581b", " ", "  ", "x ", "\n", "", None, "same text here", "same text here"]
    texts = [(i, t, "x", 1) for i, t in enumerate(odd)] + [(r[0], r[1], "x", 1) for r in rows if len(r[1] or "") < 2000]
    a, b = token_alignment.ByteLevel(open(files[0], encoding="utf-8").read()), token_alignment.Pieces(open(files[1], "rb").read())
    links, known = Counter(), {}
    for _, text, *_ in texts:
        if text and text not in known:
            sides = known[text] = _whole(text, a, b)
            known[text] = sides and (sides, [(x[0], y[0]) for x in sides[0] for y in sides[1] if x[1] < y[2] and y[1] < x[2]])
    for _, text, *_ in texts:
        links.update(known[text][1] if text and known[text] else [])
    best = defaultdict(int)
    for (_, y), n in links.items():
        best[y] = max(best[y], n)
    expected = []
    for i, text, *_ in texts:
        if not text or not known[text]:
            expected.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        (left, right), own = known[text]
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        inside = lambda side, low, high: ",".join(str(k) for k, _, e in side if low < e <= high)
        groups = ";".join(f"{inside(left, x, y)}|{inside(right, x, y)}" for x, y in zip([0, *cuts], cuts))
        usual = sum(links[p] == best[p[1]] for p in own)
        expected.append((i, len(left), len(right), len(cuts), len(own), usual, sum(links[p] for p in own), hashlib.sha256(groups.encode()).hexdigest()))
    table = spark.createDataFrame(texts, "doc_id long, text string, slice string, ids int").repartition(3)
    assert sorted(map(repr, map(tuple, token_alignment.agreement(table, *files).collect()))) == sorted(map(repr, expected))
    found = {r["id"]: r for r in token_alignment.token_groups(table, *files).where("id < 300").collect()}
    for i, n_a, n_b, n_groups, *_ in expected[:300]:
        if i >= 40 and i < 100:
            assert (len(found[i]["a"]), len(found[i]["b"]), len(found[i]["a_sizes"]), sum(found[i]["b_sizes"])) == (n_a, n_b, n_groups, n_b)


def test_no_documents(none, files):
    assert token_alignment.agreement(none, *files).count() == token_alignment.token_groups(none, *files).count() == 0


def test_hashing_a_slice_takes_little_memory():
    data = np.frombuffer(b"some words " * (token_alignment.SLICE // 11), np.uint8)
    words = token_alignment.stretches(data, np.array([0, len(data) // 3, len(data)]))
    expected = words.hashes
    tracemalloc.start()
    assert np.array_equal(token_alignment._hashes(words), expected)
    assert tracemalloc.get_traced_memory()[1] < 20 * len(data)
    tracemalloc.stop()


def test_numbers_are_packed_in_few_bytes():
    for most, width in ((0, 1), (255, 1), (256, 2), (1 << 16, 4)):
        packed = token_alignment._packed(np.arange(most + 1))
        assert len(packed) == 1 + width * (most + 1)
        assert np.array_equal(token_alignment._unpacked(token_alignment.pa.scalar(packed)), np.arange(most + 1))
