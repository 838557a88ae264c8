"""Near duplicates by MinHash bands and sequential Bayesian verification.

A document is the set of its distinct word shingles (A-Z in lower case, words
split at ASCII white space). Two documents are linked when the Jaccard
similarity of their sets reaches the threshold. Signatures are cut into bands;
documents that share a band value are candidates. A candidate pair's
signatures are compared batch after batch: as soon as the posterior
probability that the pair is similar enough falls below ``MISS``, it is
dropped. Survivors are confirmed on the full sets, so no link is wrong.

Texts with the same word sequence are one node. Every bucket has a pivot, and a
node is first compared with the pivot it shares most buckets with, which joins
most groups of copies. Afterwards only pairs in different components are
compared, in blocks of bounded size that return no more links than they have
nodes. So a bucket of any size is handled whole without listing its pairs, and
components are the same as if all candidates had been compared.

With fewer words than a shingle has, the whole sequence is the only element.
Null texts and texts without words have an empty set and link with nothing.
Null ids take no part in the smallest id of a component, which is null if all
are. One row of each component is kept: of several with that id, the one whose
words have the smallest digest. An empty table gives an empty result. Only the
id and text columns are read.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.components import components
from wardstats.llm.texts import ASCII_LOWER, keep, mix, slices, split_words, unused_name, with_text_digest

#: A pair at similarity 0.8 shares none of the bands with probability (1 - 0.8**6)**36 = 2e-5; near copies lie higher.
BANDS, BAND_ROWS = 36, 6
#: Signature values compared at a time, and the accepted chance of dropping a similar pair there.
BATCH, MISS = 24, 1e-6
#: Buckets up to FEW nodes are compared many at a time, about BLOCK nodes together; larger ones in blocks of BLOCK nodes.
FEW, BLOCK = 256, 2048

_random = np.random.Generator(np.random.PCG64(10))
_FACTORS = _random.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
#: Bytes of text handled at once.
SLICE = 1 << 19


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text given by its words' hashes, as sorted 64-bit hashes."""
    n = max(1, len(words) - size + 1) if len(words) else 0
    found = words[:n].copy()
    for i in range(1, min(size, len(words))):
        found = mix(found) + words[i : i + n]
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles, its last 16 bits."""
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    values = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 1024):
        part = np.multiply.outer(_FACTORS, values[i : i + 1024])
        part += _SHIFTS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low.astype(np.uint16)


def band_values(low: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of a signature."""
    rows = low.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    value = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        value = mix(value + rows[:, i] + np.uint64(1))
    return value.view(np.int64)


def _word_key(text: bytes | None) -> bytes:
    """A 128-bit digest of a text's word sequence."""
    return hashlib.sha256(b" ".join((text or b"").translate(ASCII_LOWER).split())).digest()[:16]


def least_matches(similarity: float) -> list[int]:
    """For each number of compared values, the matches below which a pair is dropped.

    With a uniform prior, the similarity after ``m`` matches of ``n`` follows
    Beta(m + 1, n - m + 1); it reaches ``similarity`` with the probability that
    n + 1 trials of that chance succeed at most m times.
    """
    out = []
    for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH):
        below, m = 0.0, -1
        while below < MISS:
            m += 1
            below += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``key``, ``n_shingles`` and band values of every document."""

    def run(batches):
        kinds = [pa.binary(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            for start, stop, data, offsets in slices(batch.column("text"), SLICE):
                words = split_words(data, offsets)
                hashes, raw = words.hashes, data.tobytes()
                sets = [shingles(hashes[a:b], size) for a, b in zip(words.first[:-1], words.first[1:])]
                columns = (
                    [_word_key(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])],
                    [len(s) for s in sets],
                    [band_values(signature(s)) if len(s) else [] for s in sets],
                )
                own = batch.column("id").slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([own, *map(pa.array, columns, kinds)], ["id", "key", "n_shingles", "bands"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, key binary, n_shingles long, bands array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node``, its whole set and its signature, for the nodes ``wanted`` (``node``, ``key``)."""

    def keyed(batches):
        for pdf in batches:
            pdf["key"] = [_word_key(t) for t in pdf["text"]]
            yield pdf.drop_duplicates("key")

    def sets(batches):
        for batch in batches:
            for start, stop, data, offsets in slices(batch.column("text").cast("string"), SLICE):
                words = split_words(data, offsets)
                hashes = words.hashes
                found = [shingles(hashes[a:b], size) for a, b in zip(words.first[:-1], words.first[1:])]
                low = [signature(s).tobytes() for s in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(start, stop - start), pa.array([s.tobytes() for s in found]), pa.array(low)], ["node", "shingles", "low"]
                )

    texts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(keyed, "text binary, key binary")
    texts = texts.join(wanted, "key").dropDuplicates(["node"]).select("node", "text")
    return texts.mapInArrow(sets, "node long, shingles binary, low binary")


def _similar(a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Which row pairs of two signature arrays stay after sequential comparison."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, most in enumerate(least):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (a[left, part] == b[left, part]).sum(axis=1)
        left, matches = left[matches >= most], matches[matches >= most]
    return left


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two whole sets reach the threshold."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Of the pairs ``a``, ``b``, those whose whole sets reach the threshold."""
    percent, least = round(similarity * 100), least_matches(similarity)

    def confirm(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            low = [np.frombuffer(b"".join(pdf[c]), np.uint16).reshape(len(pdf), -1) for c in ("low_a", "low_b")]
            links = []
            for i in _similar(*low, least):
                a, b = (np.frombuffer(pdf[c].iat[i], np.uint64) for c in ("shingles_a", "shingles_b"))
                if _linked(a, b, percent):
                    links.append(i)
            yield pdf.iloc[links][["a", "b"]]

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}"), F.col("low").alias(f"low_{side}")), side)
    return pairs.mapInPandas(confirm, "a long, b long")


def _open_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between different components of a bucket; each pair is compared in the first bucket that it shares."""
    percent, least = round(similarity * 100), least_matches(similarity)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("band", kind="stable")
        low = np.frombuffer(b"".join(pdf.low), np.uint16).reshape(len(pdf), -1)
        sizes = np.array([len(s) // 8 for s in pdf.shingles])
        first = np.cumsum(sizes) - sizes
        codes = np.unique(np.frombuffer(b"".join(pdf.shingles), np.uint64), return_inverse=True)[1]
        held = np.zeros(codes.max() + 1, bool)  # the shingles of the node at hand
        node, part, outside, place = pdf.node.to_numpy(), pdf.component.to_numpy().copy(), pdf.outside.to_numpy(), pdf.place.to_numpy()
        cuts, links = np.flatnonzero(np.diff(pdf.band.to_numpy(), prepend=pdf.band.iat[0])), []
        for start, stop in zip([0, *cuts], [*cuts, len(pdf)]):
            inner = start + np.flatnonzero(~outside[start:stop])
            for i in start + np.flatnonzero(outside[start:stop]):
                other = inner[part[inner] != part[i]]
                other = other[_similar(np.broadcast_to(low[i], (len(other), low.shape[1])), low[other], least)]
                shared = (low[other] == low[i]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
                other = other[shared.argmax(axis=1) == place[i]]
                if not len(other):
                    continue
                own, ends = codes[first[i] : first[i] + sizes[i]], np.cumsum(sizes[other])
                held[own] = True
                theirs = codes[np.arange(ends[-1]) + np.repeat(first[other] - ends + sizes[other], sizes[other])]
                common = np.add.reduceat(held[theirs], ends - sizes[other], dtype=np.int64)
                held[own] = False
                for j in other[100 * common >= percent * (sizes[i] + sizes[other] - common)]:
                    if part[i] != part[j]:
                        links.append((node[i], node[j]))
                        part[part == part[j]] = part[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    few = F.col("n") <= FEW
    groups = members.where(few).count() // BLOCK + 1
    group = F.when(few, F.pmod(F.xxhash64("band"), F.lit(groups))).otherwise(F.col("band")).alias("group")
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    dealt = lambda count: F.pmod(F.xxhash64("node"), blocks(count)).cast("int")
    own = [group, "band", "place", "node", "component"]
    inner = members.select(*own, F.lit(False).alias("outside"), F.explode(F.sequence(F.lit(0), blocks("n_outside") - 1)).alias("i"), dealt("n").alias("j"))
    outer = members.where("outside").select(*own, "outside", dealt("n_outside").alias("i"), F.explode(F.sequence(F.lit(0), blocks("n") - 1)).alias("j"))
    return inner.union(outer).join(sets, "node").groupBy("group", "i", "j").applyInPandas(compare, "a long, b long")


def _open_buckets(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component: with it, whether it is not the bucket's main one, and counts."""
    of = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = of.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("other")).where("main < other").drop("other")
    of = of.join(main, "band").withColumn("outside", F.col("component") != F.col("main")).drop("main")
    return of.join(of.where("outside").groupBy("band").agg(F.count(F.lit(1)).alias("n_outside")), "band")


def links(docs: DataFrame, nodes: DataFrame, size: int, similarity: float) -> DataFrame:
    """``node`` and ``component`` of all nodes with a link; ``nodes`` has node, key and bands."""
    banded = nodes.select("node", F.posexplode("bands").alias("place", "band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("node").alias("draw"), "node"))["node"].alias("pivot")).where("n > 1")
    members = keep(banded.join(shared, "band"))
    wanted = members.select("node").distinct().join(nodes.select("node", "key"), "node")
    sets = keep(_shingle_sets(docs, wanted, size))

    votes = members.where("node <> pivot").groupBy("node", "pivot").agg(F.count(F.lit(1)).alias("votes"))
    nearest = votes.groupBy("node").agg(F.max(F.struct("votes", "pivot")).alias("best")).select(F.col("node").alias("a"), F.col("best.pivot").alias("b"))
    joined = components(_confirmed(nearest, sets, similarity))
    apart = keep(_open_buckets(members.drop("pivot"), joined))
    return components(joined.toDF("a", "b").union(_open_links(apart, sets, similarity)))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable), kept, ``key`` (a digest of its words) and ``same``.

    ``same`` tells whether a document has the id and the words of the one that is kept.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = keep(_sketches(docs, words).withColumn("row", F.monotonically_increasing_id()))
    named = rows.where("n_shingles > 0").groupBy("key").agg(F.min("row").alias("node"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key", "row")).alias("least"))
    named = keep(named)
    nodes = named.select("node", "key").join(rows.select(F.col("row").alias("node"), "bands"), "node")
    linked = links(docs, nodes, words, similarity)
    parts = named.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = parts.groupBy("component").agg(F.min("least").alias("stays"))
    parts = keep(parts.join(least, "component").select("key", "stays"))
    same = F.col("id").eqNullSafe(F.col("stays.id")) & (F.col("key") == F.col("stays.key"))
    return (
        rows.where("n_shingles > 0")
        .join(parts, "key")
        .select("id", "n_shingles", F.col("stays.id").alias("component_id"), (F.col("row") == F.col("stays.row")).alias("kept"), "key", same.alias("same"))
        .union(rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"), F.lit(True), "key", F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs``, of each group of near copies only the one that is kept, whole and unchanged."""
    found = near_duplicates(docs, id, text, words, similarity)
    gone = keep(found.where("not kept").select(F.col("key").alias("_key"), F.col("id").alias("_id"), "same").distinct())
    digest = unused_name(docs, "digest")
    marked = with_text_digest(docs, text, digest, words_only=True)
    same = (F.substring(marked[digest], 1, 16) == F.col("gone._key")) & marked[id].eqNullSafe(F.col("gone._id"))
    left = marked.join(gone.where("not same").alias("gone"), same, "left_anti")
    again = gone.where("same")  # rows repeated with the id and words that stay
    if not again.isEmpty():
        repeated = left.join(again.alias("gone"), same, "left_semi").dropDuplicates([digest, id])
        left = left.join(again.alias("gone"), same, "left_anti").unionByName(repeated)
    return left.select(*docs.columns)
