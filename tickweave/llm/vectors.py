"""Near-duplicate embeddings by tiles of int8 products with an error bound for every vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.components import connected_components
from tickweave.llm.forest import smallest_linked
from tickweave.llm.tables import Scratch, pack


class Quantised:
    """Unit vectors as int8 times a scale, and the exact length of what rounding has left out."""

    def __init__(self, vectors: np.ndarray):
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        whole = np.rint(self.unit / self.scale[:, None])
        self.error = np.linalg.norm(self.unit - whole * self.scale[:, None], axis=1)
        # Whole numbers up to 127 and their sums are exact in single precision up to 1,000 dimensions.
        self.codes = whole.astype(np.int8)


def linked_pairs(x: Quantised, y: Quantised, least: float, at_once: int = 100_000):
    """Index pairs with a cosine of at least ``least``, in slices.

    For unit vectors u, v with rounding errors e, f the quantised product is off by |e| + |f| + |e||f| at
    most. Only pairs that may reach ``least`` within this bound are computed again in double precision.
    """
    exact = np.float32 if x.unit.shape[1] <= 1000 else np.float64
    whole = x.codes.astype(exact) @ y.codes.astype(exact).T
    about = whole * x.scale[:, None] * y.scale[None, :]
    bound = x.error[:, None] + y.error[None, :] + x.error[:, None] * y.error[None, :] + 1e-9
    a, b = np.nonzero(about + bound >= least)
    for first in range(0, len(a), at_once):
        i, j = a[first:first + at_once], b[first:first + at_once]
        near = np.einsum("ij,ij->i", x.unit[i], y.unit[j]) >= least
        yield i[near], j[near]


def group_near_vectors(vectors: DataFrame, least: float = 0.98, tile: int = 1024) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns ``row`` (the columns of ``vectors``), ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable, itself included) and ``kept`` (whether that is its
    own). Vectors that are null, empty, zero or hold a null or non-finite number, and those without a label,
    link with nothing. Vectors of different length never link. Equal vectors are compared once and counted
    as often as they occur.

    Vectors of a label are dealt to blocks of about ``tile``; each pair of blocks is one small product, so a
    label that holds most vectors is spread over many tasks. Comparing all vectors of a label costs the square
    of their number by nature; the tiles keep memory bounded.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    valid = F.expr("""row.label is not null and size(row.embedding) > 0
        and forall(row.embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists(row.embedding, x -> x <> 0)""")
    packed = pack(vectors).withColumn("valid", F.coalesce(valid, F.lit(False)))
    usable = packed.filter("valid").select(
        F.col("row.vec_id").alias("vec_id"), F.col("row.label").alias("label"),
        F.expr("transform(row.embedding, x -> double(x) + 0.0D)").alias("vector"))
    same = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    same = scratch.save(same.withColumn("class_id", F.xxhash64("label", "first_id", "vector")))
    blocks = same.groupBy("label", F.size("vector").alias("width")).agg(
        F.ceil(F.count("*") / F.lit(tile)).cast("int").alias("blocks"))
    dealt = (same.withColumn("width", F.size("vector")).join(blocks, ["label", "width"])
             .withColumn("block", F.pmod("class_id", "blocks").cast("int"))
             # Every block meets every other once: as first or second partner.
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("label", "width", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "class_id", "copies", "vector"))

    def compare(key, table):
        _, width, i, j = (k.as_py() for k in key)
        block = table.column("block").to_numpy()
        ids, copies = table.column("class_id").to_numpy(), table.column("copies").to_numpy()
        data = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links = np.zeros(len(ids), dtype=np.int64)
        label = np.arange(len(ids))
        if len(left) and len(right):
            x, y = Quantised(data[left]), Quantised(data[right])
            for a, b in linked_pairs(x, y, least):
                a, b = left[a], right[b]
                if i == j:
                    a, b = a[a != b], b[a != b]
                np.add.at(links, a, copies[b])
                if i != j:
                    np.add.at(links, b, copies[a])
                label = smallest_linked(np.concatenate((np.arange(len(ids)), a)), np.concatenate((label, b)), len(ids))
        found = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
        return pa.table({"a": ids[found], "b": ids[label[found]], "links": links[found]})

    met = scratch.save(dealt.groupBy("label", "width", "i", "j").applyInArrow(compare, "a bigint, b bigint, links bigint"))
    counts = met.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    labels = connected_components(met.select("a", "b"), scratch)
    classes = (same.join(counts, "class_id", "left").join(labels, same["class_id"] == labels["node"], "left")
               .withColumn("component", F.coalesce("component", "class_id")))
    least_ids = classes.groupBy("component").agg(F.min("first_id").alias("least_id"))
    classes = classes.join(least_ids, "component").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "least_id")
    found = packed.withColumn("_key", F.expr("if(valid, transform(row.embedding, x -> double(x) + 0.0D), null)")).join(
        classes, (F.col("_key") == F.col("_vector")) & (F.col("row.label") == F.col("_label")), "left")
    found = found.select("row", F.coalesce("links", F.lit(0)).alias("n_links"),
                         F.coalesce("least_id", "row.vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("row.vec_id").eqNullSafe(F.col("component_id")))
