"""Near-duplicate groups by consistent weighted sampling of TF-IDF shingles.

1. Document frequencies of five-word shingles are counted in 2**IDF_BITS hash
   buckets over all documents; the table of weights has that fixed size.
2. Improved consistent weighted sampling draws SAMPLES samples from each text's
   weighted shingles; two texts agree in a sample with the probability of their
   weighted Jaccard similarity. Each sample and the next one give a bucket key, so
   that texts with 40% of their shingles in common still meet.
3. In each bucket all members are paired with the most central one, the text
   whose buckets are the fullest, so n members give n - 1 pairs. Pairs are verified
   by their exact weighted Jaccard similarity, or else by the words that they have
   in common: a changed word changes five shingles, so texts that are 95% equal
   word by word can have little more than half of their shingles in common.
   A bucket with members unlike its centre may hold other pairs. Its members, those
   alike to the centre too, are looked up by their rarest shingles: similar texts
   share one of them, while a template that many texts have is not among them. Each
   shingle pairs the unlike texts with one of its holders, so n holders again give
   fewer than n pairs.
4. Verified links are joined to groups by repeated star contraction.

Equal texts are one node throughout, so large groups of copies cost one row.
A node is the 64-bit hash of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.llm.shingles import SHINGLE_WORDS, shingles, word_hashes, words_in_place
from ratekit.operators.components import connected_groups
from ratekit.operators.storage import stored

THRESHOLD = 0.8
IDF_BITS = 18
# How much more the rarest shingle weighs than one in every document. It is kept
# low, as the text that a large group of copies shares is frequent by itself.
IDF_SPREAD = 0.2
SAMPLES = 30
# Orders in which a shingle's holders are ranked to find the one that the others are paired with.
ORDERS = 8

_random = np.random.default_rng(20)
_VARIATES = 1 << 16
_GAMMA = _random.gamma(2.0, 1.0, _VARIATES)
_LOG_GAMMA = np.log(_random.gamma(2.0, 1.0, _VARIATES))
_UNIFORM = _random.random(_VARIATES)
_SEEDS = _random.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 13


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each bucket of shingles: 1 for the commonest, 1 + IDF_SPREAD for the rarest."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << IDF_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[np.unique(shingles(text) >> np.uint64(64 - IDF_BITS)).astype(np.int64)] += 1
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": seen, "n": counts[seen]})

    found = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(1 << IDF_BITS)
    frequency[found["bucket"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.float64)
    total = docs.count()
    return 1 + IDF_SPREAD * np.log((total + 1) / (frequency + 1)).clip(0) / np.log(total + 2)


def weighted_shingles(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, sorted, and their TF-IDF weights."""
    found, times = np.unique(shingles(text), return_counts=True)
    return found, times * weights[(found >> np.uint64(64 - IDF_BITS)).astype(np.int64)]


def rarest_shingles(found: np.ndarray, weight: np.ndarray, weights: np.ndarray, threshold: float) -> np.ndarray:
    """The rarest shingles that have more than ``1 - threshold`` of a text's weight.

    Texts of at least that similarity share one of them, as all texts use one order.
    """
    order = np.lexsort((found, -weights[(found >> np.uint64(64 - IDF_BITS)).astype(np.int64)]))
    reached = np.cumsum(weight[order])
    return found[order[: np.searchsorted(reached, (1 - threshold) * weight.sum() * (1 + 1e-9), side="right") + 1]]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the lesser weights over the sum of the greater; 0 if both are empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def common_words(a: np.ndarray, b: np.ndarray, threshold: float = 0.0) -> float:
    """Share of the words of two texts, given as word hashes, that both have; 0 if it can't reach ``threshold``."""
    if min(len(a), len(b)) < threshold * max(len(a), len(b), 1):
        return 0.0
    shared = min(words_in_place(a, b), words_in_place(b, a))
    return shared / max(len(a) + len(b) - shared, 1)


def weighted_samples(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """SAMPLES consistent samples (32-bit hashes of shingle and weight level)."""
    best = np.full(SAMPLES, np.inf)
    chosen = np.zeros(SAMPLES, dtype=np.uint64)
    log_weight = np.log(weight)
    for start in range(0, len(found), _BLOCK):
        part = found[start : start + _BLOCK]
        draw = ((part[None, :] * _SEEDS[:, None]) >> np.uint64(48)).astype(np.int64)
        r, shift = _GAMMA[draw], _UNIFORM[draw]
        level = np.floor(log_weight[None, start : start + _BLOCK] / r + shift)
        score = _LOG_GAMMA[draw] - r * (level - shift + 1)
        at = score.argmin(axis=1)[:, None]
        least = np.take_along_axis(score, at, 1)[:, 0]
        levels = np.take_along_axis(level, at, 1)[:, 0].astype(np.int64).astype(np.uint64)
        sample = (part[at[:, 0]] + levels * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        chosen = np.where(least < best, sample, chosen)
        best = np.minimum(best, least)
    return (chosen >> np.uint64(32)).astype(np.uint32).view(np.int32)


def near_duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Group of every document: (doc_id, node, group), one row per row of ``docs``.

    ``docs`` has doc_id and text. ``group`` is the least node of the group. A
    null text counts as empty. Texts without words are alike only if equal; texts
    of one to four words are compared as a whole. Null or repeated ids are
    no matter, as only texts are compared. An empty table gives an empty result.
    Texts are linked if ``threshold`` of their weighted shingles or of their words
    are common to both.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    shared = spark.sparkContext.broadcast(shingle_weights(texts))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # One text at a time, so that a batch of long texts doesn't hold all their shingles.
            found = (weighted_shingles(text, shared.value) for text in batch["text"])
            drawn = [weighted_samples(*f) if len(f[0]) else None for f in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "node": batch["node"], "samples": drawn})

    drawn = stored(texts.mapInPandas(sample, "doc_id long, node long, samples array<int>"), "weighted-samples")
    nodes = drawn.where(F.col("samples").isNotNull()).groupBy("node").agg(F.first("samples").alias("samples"))
    groups = drawn.select("doc_id", "node")
    members = stored(_shared_buckets(nodes), "bucket-members")
    if not members.take(1):
        return groups.withColumn("group", F.col("node"))
    bodies = texts.select("node", "text").dropDuplicates(["node"])
    bodies = stored(bodies.join(members.select("node").distinct(), "node", "left_semi"), "bucket-texts")
    paired = stored(_pair_with_centre(members), "bucket-pairs")
    checked = stored(_verify(paired, bodies, shared, threshold), "verified-pairs")
    further = stored(_pair_by_rare_shingles(_unsettled(paired, checked), bodies, shared, threshold), "further-pairs")
    further = further.join(checked, ["a", "b"], "left_anti")
    links = checked.unionByName(_verify(further, bodies, shared, threshold)).where("alike").select("a", "b")
    roots = connected_groups(links.distinct())
    return groups.join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("group"))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group's least doc_id stays.

    A null id comes first; between texts of one id the lesser node decides, and of
    rows that repeat both one stays. All columns pass through.
    """
    no_id = F.lit(-(2**63))
    groups = near_duplicate_groups(docs, threshold).select(F.coalesce("doc_id", no_id).alias("kept_doc"), "node", "group")
    kept = groups.groupBy("group").agg(F.min(F.struct("kept_doc", "node")).alias("kept")).select("kept.*")
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), no_id).alias("kept_doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"),
    )
    same = Window.partitionBy("kept_doc", "node").orderBy(F.lit(0))
    found = rows.join(kept, ["kept_doc", "node"]).withColumn("copy", F.row_number().over(same))
    return found.where("copy = 1").select("row.*")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one."""
    banded = nodes.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1))))
    drawn = [F.get("samples", (F.col("band") + i) % SAMPLES) for i in range(2)]
    members = banded.select("node", "band", F.xxhash64("band", *drawn).alias("key"))
    full = members.groupBy("key").agg(F.count("*").alias("bucket_size")).where("bucket_size > 1")
    return members.join(full, "key")


def _pair_with_centre(members: DataFrame) -> DataFrame:
    """Pair each bucket's members b with its centre a."""
    weight = members.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    ranked = members.select("node", "key").join(weight, "node")
    centres = ranked.groupBy("key").agg(F.max(F.struct("centrality", "node"))["node"].alias("a"))
    pairs = members.join(centres, "key").where(F.col("node") != F.col("a"))
    return pairs.select("a", F.col("node").alias("b"), "band").distinct()


def _unsettled(paired: DataFrame, checked: DataFrame) -> DataFrame:
    """Members of buckets in which some are unlike the centre: (node, unlike)."""
    tested = paired.join(checked, ["a", "b"])
    # A centre has one bucket in each band. With a single other member nothing is left to compare.
    mixed = tested.groupBy("a", "band").agg(F.count("*").alias("n"), F.bool_and("alike").alias("settled")).where("n > 1 AND NOT settled")
    return tested.join(mixed, ["a", "band"]).groupBy(F.col("b").alias("node")).agg(F.bool_or(~F.col("alike")).alias("unlike"))


def _pair_by_rare_shingles(unsettled: DataFrame, bodies: DataFrame, shared, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts that share a rare shingle, at least one of them unlike a centre."""
    # Of two texts of equal length, (1 - threshold) / (1 + threshold) of the words may differ, each in up to five shingles.
    least_shared = max(0.0, 1 - SHINGLE_WORDS * (1 - threshold) / (1 + threshold))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rare = [rarest_shingles(*weighted_shingles(t, shared.value), shared.value, least_shared) for t in batch["text"]]
            counts = [len(r) for r in rare]
            yield pd.DataFrame(
                {c: np.repeat(batch[c].to_numpy(), counts) for c in ("node", "unlike")}
                | {"shingle": np.concatenate(rare).view(np.int64) if rare else np.zeros(0, np.int64)}
            )

    holders = stored(unsettled.join(bodies, "node").mapInPandas(look_up, "node long, unlike boolean, shingle long"), "rare-shingles")
    rank = F.xxhash64("node", F.pmod("shingle", F.lit(ORDERS)))
    first = (
        holders.groupBy("shingle")
        .agg(F.min(F.struct(rank.alias("rank"), "node", "unlike")).alias("first"), F.count("*").alias("n"), F.bool_or("unlike").alias("any"))
        .where("n > 1 AND any")
        .select("shingle", F.col("first.node").alias("other"), F.col("first.unlike").alias("other_unlike"))
    )
    pairs = holders.join(first, "shingle").where("node != other AND (unlike OR other_unlike)")
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _verify(paired: DataFrame, bodies: DataFrame, shared, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) with their exact similarity test."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, features, words = None, None, None
        for batch in batches:
            alike = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:  # rows come sorted by a
                    last, features, words = a, weighted_shingles(text_a, shared.value), word_hashes(text_a)
                alike.append(
                    weighted_jaccard(features, weighted_shingles(text_b, shared.value)) >= threshold
                    or common_words(words, word_hashes(text_b), threshold) >= threshold
                )
            yield batch[["a", "b"]].assign(alike=alike)

    pairs = paired.select("a", "b").distinct()
    side = lambda name: bodies.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(compare, "a long, b long, alike boolean")
