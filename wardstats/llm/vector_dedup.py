"""All pairs of vectors with a cosine of at least a threshold, by a metric range join.

Vectors are brought to length 1, where a cosine of at least c means a distance
of at most ``sqrt(2 - 2c)``. Pivots drawn from the vectors divide them into
cells, each vector belonging to its nearest pivot. By the triangle inequality, a
vector can only be that close to one in another cell if it lies that close to
the boundary of the two cells; it is then copied there. Cells are compared
independently, large ones in blocks of about ``BLOCK`` vectors, so no task
gathers a whole cell. The join is exact: candidates from single-precision
products are decided in double precision.

The fewer vectors lie near boundaries, the fewer copies are made; vectors
without any structure in many dimensions are all near all boundaries, and the
work then grows with the square of their number.

Equal vectors are joined once and counted. Null or zero vectors and those with
null or non-finite components link with nothing. Shorter vectors count as filled
up with zeros. Null ids take no part in the smallest id of a component.
Repeated rows link with each other, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.llm.components import components
from wardstats.llm.texts import keep

#: Vectors in a block, on average; there are as many pivots as blocks of this size are needed.
BLOCK = 4096


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of number arrays as rows of equal width."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``n`` rows over links ``a`` to ``b``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    while (label[label] != label).any():
        label = label[label]
    return label


def _linked(nodes: DataFrame, width: int, cosine: float) -> DataFrame:
    """For each node with links: ``links`` (vectors linked in one block) and ``root``, a node it reaches there."""
    reach = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    count = nodes.count()
    drawn = nodes.orderBy(F.xxhash64("node"), "node").limit(-(-count // BLOCK)).select("vector").toPandas()["vector"]  # one for each BLOCK vectors
    if not count:
        return nodes.sparkSession.createDataFrame([], "node long, links long, root long")
    pivots = _unit(np.stack([np.pad(np.asarray(v, float), (0, width - len(v))) for v in drawn]))

    def cells(batches):
        for batch in batches:
            near = _unit(_matrix(batch.column("vector"), width)) @ pivots.T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.argmax(axis=1))], [*batch.schema.names, "cell"])

    placed = keep(nodes.select("node", "n", "vector").mapInArrow(cells, f"node long, n long, vector {dict(nodes.dtypes)['vector']}, cell long"))
    sizes = np.zeros(len(pivots), np.int64)
    for r in placed.groupBy("cell").count().collect():  # one row for each pivot
        sizes[r["cell"]] = r["count"]
    blocks = np.maximum(1, -(-sizes // (2 * BLOCK)))
    first = np.cumsum(blocks) - blocks
    cell_of = np.repeat(np.arange(len(pivots)), blocks)

    def copies(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                near = _unit(_matrix(batch.column("vector"), width)) @ pivots.T
                cell = batch.column("cell").to_numpy()
                gap = np.sqrt(np.maximum(2 - 2 * pivots[cell] @ pivots.T, 0))
                # The distance to the boundary of two cells; pivots that almost coincide set no bound.
                margin = np.where(gap > 1e-3, (near[np.arange(len(cell)), cell][:, None] - near) / np.maximum(gap, 1e-3), 0)
                own = first[cell] + batch.column("node").to_numpy() % blocks[cell]
                row, other = np.nonzero((margin <= reach)[:, cell_of])
                low, high = np.minimum(own[row], other), np.maximum(own[row], other)
                moved = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(own[row]), *(moved.column(c) for c in ("node", "n", "vector"))], ["low", "high", "own", "node", "n", "vector"])

    def join(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(pdf), width))
        for row, v in zip(vectors, pdf.vector):
            row[: len(v)] = v
        vectors = _unit(vectors)
        rough = vectors.astype(np.float32)
        left, right = np.flatnonzero(pdf.own == key[0]), np.flatnonzero(pdf.own == key[1])
        found = []
        for i in range(0, len(left), 1024):
            a, b = np.nonzero(rough[left[i : i + 1024]] @ rough[right].T >= cosine - 1e-5)
            a, b = left[i + a], right[b]
            if key[0] == key[1]:
                a, b = a[a < b], b[a < b]
            for k in range(0, len(a), 1 << 16):
                x, y = a[k : k + (1 << 16)], b[k : k + (1 << 16)]
                sure = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= cosine
                found.append((x[sure], y[sure]))
        a, b = (np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, int),) * 2
        n, node = pdf.n.to_numpy(), pdf.node.to_numpy()
        links = np.bincount(a, n[b], len(pdf)) + np.bincount(b, n[a], len(pdf))
        some = np.flatnonzero(links)
        return pd.DataFrame({"node": node[some], "links": links[some].astype(np.int64), "root": node[_labels(len(pdf), a, b)[some]]})

    dealt = placed.mapInArrow(copies, f"low long, high long, own long, node long, n long, vector {dict(nodes.dtypes)['vector']}")
    return dealt.groupBy("low", "high").applyInPandas(join, "node long, links long, root long")


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: id, n_links (other vectors linked directly), component_id (smallest id reachable) and kept."""
    rows = vectors.select(vectors[id].alias("id"), vectors[vector].alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    nodes = rows.where("vector is not null").groupBy("vector").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    nodes = keep(nodes.withColumn("node", F.monotonically_increasing_id()))
    width = nodes.agg(F.max(F.size("vector"))).first()[0] or 0
    found = keep(_linked(nodes, width, cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    of = nodes.join(links, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = of.groupBy("component").agg(F.min("least").alias("component_id"))
    of = keep(of.join(least, "component").select("vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"))
    known = rows.where("vector is not null").join(of, "vector", "left").select("id", "n_links", "component_id")
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
