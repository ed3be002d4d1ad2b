"""Mix document sources to target token shares by entropy balancing.

Among all ways to repeat or drop a source's documents so that its words sum to
the target, with no document repeated more than MAX_COPIES times, the one
closest to "each document once" in relative entropy gives a document of size x
the rate min(MAX_COPIES, exp(lambda * x)). One dual variable lambda per source is found by
Newton steps, each a distributed sum over the sources' size histograms.

Rates are rounded to whole copies by systematic sampling in size order: the
fractional parts are summed over a source's documents from short to long, and a
document gets its extra copy where the sum passes a whole number. A source's
words then differ from the target by less than one long document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.storage import stored


MAX_COPIES = 2.0
TOLERANCE = 1e-6
_MAX_STEPS = 60  # Bisection alone reaches TOLERANCE within this many steps.
_BLOCKS = 1024
_STARTS = 32


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    total_share: float = 1.5,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` times all words by weight. No target exceeds ``max_copies``
    times its source's size; what lies above is shared among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights))
    cap = F.col("source_size") * F.lit(float(max_copies))
    # These windows run over one row per source. Sources reach their cap in the
    # order of cap / weight; the first that does not sets the level for the rest.
    everything = Window.partitionBy()
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), "rank")
    level = (F.col("total") - F.col("cap_so_far") + F.col("cap")) / F.col("weight_left")
    return (
        sources.withColumn("rank", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))))
        .withColumns({"weight": weight, "cap": cap, "total": F.sum("source_size").over(everything) * total_share})
        .withColumn("cap_so_far", F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("weight_left", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("place", F.row_number().over(by_cap))
        .withColumn("open_at", F.when(F.col("cap") > level * F.col("weight"), F.struct("place", level.alias("level"))))
        .withColumn("level", F.min("open_at").over(everything)["level"])
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def tilted_rates(sizes: DataFrame, targets: DataFrame, max_copies: float = MAX_COPIES) -> DataFrame:
    """Rate of every (source, size) with its count of documents.

    ``sizes`` has one row per document (source, size), ``targets`` one row per
    source. Documents of size 0 keep the rate 1: they change no sum.
    """
    histogram = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "size-histogram")
    x = F.col("size") / F.col("mean_size")
    words = F.col("n") * F.col("size")
    means = histogram.groupBy("source").agg((F.sum(words) / F.sum("n")).alias("mean_size"))
    dual = targets.alias("t").join(means.alias("m"), F.col("t.source").eqNullSafe(F.col("m.source"))).select(
        "t.source",
        "mean_size",
        "target",
        # At the cap every document is taken max_copies times; no finite lambda does that.
        (F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-12)).alias("full"),
        F.lit(0.0).alias("tilt"),
        F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("error"),
    )
    for _ in range(_MAX_STEPS):
        dual = stored(_newton_step(histogram, dual, x, words, max_copies), "dual")
        worst = dual.where(~F.col("full")).agg(F.max("error")).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    rate = (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("full"), max_copies)
        .otherwise(F.least(F.lit(max_copies), F.exp(F.col("tilt") * x)))
    )
    return (
        histogram.alias("h")
        .join(dual.alias("d"), F.col("h.source").eqNullSafe(F.col("d.source")))
        .select("h.source", "size", "n", rate.alias("rate"))
    )


def _newton_step(histogram: DataFrame, dual: DataFrame, x, words, max_copies: float) -> DataFrame:
    """One Newton step on log(words taken), kept inside the bracket found so far."""
    rate = F.least(F.lit(max_copies), F.exp(F.least(F.col("tilt") * x, F.lit(700.0))))
    slope = F.when(rate < max_copies, words * x * rate).otherwise(0.0)
    joined = histogram.alias("h").join(dual.alias("d"), F.col("h.source").eqNullSafe(F.col("d.source")))
    kept = ["mean_size", "target", "full", "tilt", "low", "high"]
    sums = joined.groupBy("d.source", *kept).agg(F.sum(words * rate).alias("taken"), F.sum(slope).alias("slope"))
    below = F.col("taken") < F.col("target")
    newton = F.col("tilt") + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.col("slope")
    middle = (F.col("low") + F.col("high")) / 2
    inside = (newton > F.coalesce("low", F.lit(float("-inf")))) & (newton < F.coalesce("high", F.lit(float("inf"))))
    outward = F.when(below, F.col("tilt") * 2 + 1).otherwise(F.col("tilt") * 2 - 1)
    done = F.col("full") | (F.col("taken") == 0) | (F.abs(F.col("taken") / F.col("target") - 1) <= TOLERANCE)
    return (
        sums.withColumn("low", F.when(below, F.col("tilt")).otherwise(F.col("low")))
        .withColumn("high", F.when(below, F.col("high")).otherwise(F.col("tilt")))
        .withColumn("error", F.when(done, 0.0).otherwise(F.abs(F.col("taken") / F.col("target") - 1)))
        .withColumn(
            "tilt",
            F.when(done, F.col("tilt"))
            .when((F.col("slope") > 0) & inside, newton)
            .otherwise(F.coalesce(middle, outward)),
        )
        .select("source", "mean_size", "target", "full", "tilt", "low", "high", "error")
    )


def whole_copies(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``copies`` (long) to each document of ``sizes`` (doc_id, source, size).

    The choice depends on the data only, so reruns agree. Where documents of one
    source and size differ in copies, a hash of doc_id decides, in blocks, so
    that no task needs all of them.
    """
    fraction = F.col("rate") - F.floor("rate")
    in_order = Window.partitionBy("source").orderBy("size")  # one row per distinct size
    upto = F.sum(F.col("n") * fraction).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    cells = (
        rates.withColumns({"upto": F.round(upto, 6), "whole": F.floor("rate")})
        .withColumn("from", F.coalesce(F.lag("upto").over(in_order), F.lit(0.0)))
        .withColumn("aim", F.col("n") * F.col("size") * fraction)
    )
    # Of a few starting points for the sums, each source takes the one that comes nearest its target.
    start = F.explode(F.array(*(F.lit((i + 0.5) / _STARTS) for i in range(_STARTS)))).alias("start")
    extra = F.floor(F.col("upto") + F.col("start")) - F.floor(F.col("from") + F.col("start"))
    miss = F.abs(F.sum(extra * F.col("size") - F.col("aim")))
    starts = (
        cells.select("source", "size", "upto", "from", "aim", start)
        .groupBy("source", "start")
        .agg(miss.alias("miss"))
        .groupBy(F.col("source").alias("s_source"))
        .agg(F.min(F.struct(F.round("miss", 3).alias("miss"), "start"))["start"].alias("start"))
    )
    cells = cells.join(starts, F.col("source").eqNullSafe(F.col("s_source"))).select(
        F.col("source").alias("c_source"), F.col("size").alias("c_size"), "n", "whole", extra.alias("extra")
    )
    placed = sizes.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(_BLOCKS))).join(
        cells, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("size") == F.col("c_size"))
    )
    mixed = (F.col("extra") > 0) & (F.col("extra") < F.col("n"))
    clear = placed.where(~mixed).withColumn("copies", F.col("whole") + (F.col("extra") > 0).cast("bigint"))
    cell = ["c_source", "c_size"]
    ranked = placed.where(mixed).withColumn(
        "place", F.row_number().over(Window.partitionBy(*cell, "block").orderBy(F.xxhash64("doc_id"), "doc_id"))
    )
    before = (
        placed.where(mixed)
        .groupBy(*cell, "block")
        .agg(F.count("*").alias("in_block"))
        .withColumn("before", F.sum("in_block").over(Window.partitionBy(*cell).orderBy("block")) - F.col("in_block"))
        .select(*(F.col(c).alias(f"b_{c}") for c in [*cell, "block"]), "before")
    )
    chosen = ranked.join(
        before,
        F.col("c_source").eqNullSafe(F.col("b_c_source"))
        & (F.col("c_size") == F.col("b_c_size"))
        & (F.col("block") == F.col("b_block")),
    ).withColumn("copies", F.col("whole") + (F.col("before") + F.col("place") <= F.col("extra")).cast("bigint"))
    return clear.select(*sizes.columns, "copies").unionByName(chosen.select(*sizes.columns, "copies"))


def mix(
    sizes: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    total_share: float = 1.5,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every document.

    ``sizes`` has the columns doc_id, source and size (words, never null) and may
    carry more under the name ``row``; it is read several times, so pass a stored
    table. A null source is a source of its
    own. Repeated rows count as documents of their own. An empty table gives an
    empty result.
    """
    targets = stored(source_targets(sizes, weights, total_share, max_copies), "source-targets")
    copies = whole_copies(sizes, tilted_rates(sizes, targets, max_copies))
    named = targets.withColumnRenamed("source", "t_source")
    return copies.join(named, F.col("source").eqNullSafe(F.col("t_source"))).select(
        *sizes.columns, "source_size", "target", "copies"
    )
