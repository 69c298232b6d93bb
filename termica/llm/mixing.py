"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's expected number of
copies is its source's target over the source's size: the whole part is given
to every document, and the fraction is the probability ``p`` of one more copy.
Extra copies are drawn by Pareto order sampling: documents are ranked by the
odds of a seeded random number over the odds of ``p``, and the lowest ranks are
taken until the source's remaining words are reached.

The cut in that ranking is found without sorting a source in one task. Ranks
fall into about sqrt(documents) bins per source; summed bin sizes show which
bin holds the cut, and only that bin is sorted. The outcome is one row per
source, which is broadcast, so documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """``source, weight``: the weights in turn, over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])[place % len(weights)]
    return docs.select(F.col(source).alias("source")).distinct().select("source", turn.alias("weight"))


def source_targets(sized: DataFrame, weights: DataFrame, total: float | None, cap: float) -> DataFrame:
    """``source, source_size, rows, target`` for ``source, size`` rows.

    Targets are proportional to weight but stop at ``cap`` times the source's
    size; what is cut off goes to the others by weight. With sources in order
    of size over weight, the level at which the k-th would be the first source
    not cut off is highest where that is true, so the common level is a maximum.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    found = totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left")
    found = found.select("t.*", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    everything = Window.partitionBy()
    limit = F.least(
        F.lit(float(total)) if total is not None else F.sum("source_size").over(everything),
        F.sum(F.when(F.col("weight") > 0, F.col("source_size") * F.lit(cap))).over(everything),
    )
    order = Window.orderBy((F.col("source_size") / F.col("weight")).asc_nulls_last(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("limit") - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * F.lit(cap)) / F.sum(
        "weight"
    ).over(onwards)
    return (
        found.withColumn("limit", limit)
        .withColumn("level", F.when(F.col("weight") > 0, level))
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            "rows",
            F.coalesce(
                F.least(F.col("source_size") * F.lit(cap), F.col("weight") * F.col("level")), F.lit(0.0)
            ).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    total: float | None = None,
    cap: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    ``weights`` holds ``source, weight``; a source it lacks gets nothing, and a
    null source is a source of its own. ``total`` is the size of the mix, by
    default that of ``docs``. A source's taken size is within half a document of
    its target. The draw depends only on ``key`` and ``seed``: runs agree, and
    rows with equal keys are taken together. Null sizes count as 0. An input
    column named like an output is replaced; an empty table gives an empty one.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11)
    draw = (bits + 0.5) / F.lit(float(2**53))
    sized = docs.select(
        F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), draw.alias("draw")
    ).checkpoint()

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        source_targets(sized, weights, total, cap)
        .withColumn("whole", F.floor(rate))
        .withColumn("p", rate - F.col("whole"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("bins", F.ceil(F.sqrt("rows")))
        .checkpoint()
    )

    # The rank as a number from 0 to 1: r / (1 + r) for r = odds(draw) / odds(p).
    def rank(u: Column, p: Column) -> Column:
        mine, others = u * (1 - p), (1 - u) * p
        return mine / (mine + others)

    ranked = (
        sized.alias("s")
        .join(F.broadcast(plan.where("rest > 0")).alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
        .select("s.source", "size", "rest", rank(F.col("draw"), F.col("p.p")).alias("rank"), "bins")
        .withColumn("bin", F.floor(F.col("rank") * F.col("bins")))
    )
    by_bin = Window.partitionBy("source").orderBy("bin")
    last = (
        ranked.groupBy("source", "bin")
        .agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
        .withColumn("before", F.sum("size").over(by_bin) - F.col("size"))
        .where("before < rest and rest <= before + size")
        .select("source", "bin", "before")
    )
    in_order = Window.partitionBy("source").orderBy("rank")
    cuts = (
        ranked.alias("r")
        .join(F.broadcast(last).alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")) & F.expr("r.bin = l.bin"))
        .select("r.source", "r.bin", "rank", "size", "rest", "before")
        .withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
        .groupBy("source", "bin")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("rank"))).alias("cut"))
    )
    final = plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
    final = final.select(
        F.struct("p.source", "source_size", "target", "whole", "p", "bins", "bin", "cut").alias("_mix")
    )
    mine = rank(draw, F.col("_mix.p"))
    bin_of = F.floor(mine * F.col("_mix.bins"))
    extra = (bin_of < F.col("_mix.bin")) | ((bin_of == F.col("_mix.bin")) & (mine <= F.col("_mix.cut")))
    return (
        docs.join(F.broadcast(final), F.col(source).eqNullSafe(F.col("_mix.source")), "left")
        .withColumns(
            {
                "source_size": F.col("_mix.source_size"),
                "target": F.col("_mix.target"),
                "copies": F.col("_mix.whole") + F.coalesce(extra, F.lit(False)).cast("long"),
            }
        )
        .drop("_mix")
    )
