"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickweave.llm.tables import Scratch, pack


def repetition_rates(docs: DataFrame, weights: DataFrame | None, evenness: float) -> DataFrame:
    """Mean number of copies per document of each source (``source``, ``rate``).

    Sizes count characters. Given weights are shares of the mixture by source; without them the share
    of a source is its size to the power ``1 - evenness``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + F.lit(1)).alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(1 - evenness)))
    else:
        w = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        shares = sizes.join(w, sizes["source"].eqNullSafe(w["_source"])).drop("_source")
    total = shares.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    # The totals are one row.
    return shares.join(F.broadcast(total)).select(
        "source", (F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """The Poisson distribution function of every rate around its mean: ``first`` count and ``steps``.

    Counts further than 12 standard deviations (and 20) from the mean have no weight in double precision.
    Terms are added in logarithms, so large rates don't underflow.
    """
    reach = F.expr("int(12 * sqrt(rate)) + 20")
    spread = rates.withColumn("top", F.ceil("rate").cast("int") + reach).withColumn(
        "k", F.explode(F.expr("sequence(0, top)")))
    order = Window.partitionBy("source").orderBy("k")
    terms = spread.withColumn("log_factorial", F.sum(F.when(F.col("k") > 0, F.log("k")).otherwise(0.0)).over(order))
    terms = terms.withColumn("p", F.when(F.col("rate") <= 0, F.when(F.col("k") == 0, 1.0).otherwise(0.0)).otherwise(
        F.exp(F.col("k") * F.log("rate") - F.col("rate") - F.col("log_factorial"))))
    terms = terms.withColumn("below", F.sum("p").over(order)).filter(F.col("k") >= F.col("rate") - reach)
    return terms.groupBy("source").agg(
        F.min("k").alias("first"), F.expr("transform(array_sort(collect_list(struct(k, below))), x -> x.below)").alias("steps"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, evenness: float = 0.3, seed: int = 17) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in a random order of all copies.

    Every document draws its number of copies from a Poisson distribution with its source's mean rate; the
    draw is a hash of ``doc_id``, text length and ``seed``, so a rerun gives the same mixture. Returns
    ``row`` with the document's columns, ``copy_no`` from 0, and ``position``, by which each output
    partition is sorted. Sources missing in given ``weights`` are left out; a null source is a source.
    Repeated rows draw alike. Empty texts take part. An empty table gives an empty result.
    """
    # Written first: Spark then knows that the table is small, and doesn't shuffle the texts by source to join it.
    steps = Scratch(docs.sparkSession, "mixing").save(
        poisson_steps(repetition_rates(docs, weights, evenness)).withColumnRenamed("source", "_source"))
    packed = pack(docs).withColumn("source", F.col("row.source"))
    draw = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.char_length("row.text"))
    chance = F.shiftrightunsigned(draw, 11) / F.lit(float(2 ** 53))
    mixed = (
        packed.join(steps, packed["source"].eqNullSafe(steps["_source"]))
        .withColumn("_chance", chance)
        .withColumn("_copies", F.expr("first + size(filter(steps, x -> x <= _chance))"))
        .filter("_copies > 0")
        .select("row", F.explode(F.expr("sequence(0, _copies - 1)")).alias("copy_no")))
    place = F.xxhash64(F.lit(seed + 1), F.col("row.doc_id"), F.char_length("row.text"), F.col("copy_no"))
    # Random partition, then random order inside: a shuffle of everything without a sampling pass.
    return mixed.withColumn("position", place).repartition("position").sortWithinPartitions("position")
