"""Records that probably describe one event under several numbers.

A set-similarity join finds pairs of records that agree on their block columns,
differ little in age and share most terms of their text; linked records form
clusters. Two steps keep the join small:

* records that agree in all of this are one node, so a thousand copies of a record
  cost no more than one;
* two term sets can only be similar enough if they share one of a few terms from the
  front of a common order, longest terms first, as these are the rarest. Nodes are
  joined on those terms instead of on the whole block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.operators.components import connected_groups
from ratekit.operators.storage import stored
from ratekit.plans.text import terms

BLOCK = ("area_code", "died_on", "sex")


def similar_nodes(nodes: DataFrame, block: Sequence[str], min_percent: int, max_age_gap: int) -> DataFrame:
    """Pairs (a, b) of similar nodes. ``nodes``: node, ``block``, age_years and terms (distinct, not empty)."""
    size = F.size("terms")
    # Sets of at least min_percent similarity share one of this many first terms.
    front = size - F.floor((size * min_percent + 99) / 100) + 1
    # Ordering by negated length, then text, puts long terms first.
    ordered = F.array_sort(F.transform("terms", lambda t: F.struct((-F.length(t)).alias("order"), t.alias("term"))))
    keyed = nodes.withColumn("first_term", F.explode(F.slice(ordered, F.lit(1), front.cast("int"))["term"]))
    a, b = keyed.alias("a"), keyed.alias("b")
    same = F.col("a.first_term") == F.col("b.first_term")
    for column in block:
        same &= F.col(f"a.{column}") == F.col(f"b.{column}")
    shared = F.size(F.array_intersect("a.terms", "b.terms"))
    union = F.size("a.terms") + F.size("b.terms") - shared
    alike = (F.abs(F.col("a.age_years") - F.col("b.age_years")) <= max_age_gap) & (100 * shared >= min_percent * union)
    pairs = a.join(b, same & (F.col("a.node") < F.col("b.node")) & alike)
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def duplicate_clusters(
    current: DataFrame, block: Sequence[str] = BLOCK, min_percent: int = 80, max_age_gap: int = 1
) -> DataFrame:
    """Clusters of two or more records: record_id, cluster_id (the least record_id), cluster_size.

    ``current`` has one row per record with record_id, ``block``, age_years and
    cause_text. Records are linked when their block columns are equal, ages differ by at
    most ``max_age_gap`` and the terms that both texts have are at least ``min_percent``
    of the terms that either has. A record without an age or without terms has no
    links.
    """
    key = [*block, "age_years", "terms"]
    rows = current.select("record_id", *block, "age_years", F.array_sort(terms(F.col("cause_text"))).alias("terms"))
    rows = stored(rows.where("size(terms) > 0").dropna(subset=[*block, "age_years"]), "record-terms")
    nodes = stored(rows.groupBy(*key).agg(F.min("record_id").alias("node"), F.count("*").alias("n")), "record-nodes")
    roots = connected_groups(similar_nodes(nodes, block, min_percent, max_age_gap))
    # Few records have a duplicate, so only their nodes go back to the records.
    grouped = nodes.join(roots, "node", "left").where("n > 1 OR root IS NOT NULL").withColumn("cluster_id", F.coalesce("root", "node"))
    grouped = stored(grouped.select(*key, "cluster_id", "n"), "clustered-nodes")
    sizes = grouped.groupBy("cluster_id").agg(F.sum("n").alias("cluster_size"))
    return rows.join(grouped, key).join(sizes, "cluster_id").select("record_id", "cluster_id", "cluster_size")
