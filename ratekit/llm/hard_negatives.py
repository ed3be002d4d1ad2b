"""Hard negatives for contrastive training: near misses of another label.

Anchors and candidates are packed into tiles of a few hundred rows, and each
anchor tile meets every candidate tile once. A pair of tiles is scored by one
exact integer matrix product (Strassen's recursion). What a task finds is kept in
heaps of fixed depth, merged from tile to tile and then across tasks:

1. each anchor's positives, its best rows of the same label;
2. for each positive a window of scores below it, and in the window the best rows
   of other labels.

Candidate tiles are dealt into groups and only the anchor tiles are repeated, once
per group, so no task or group holds more than a fixed number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.llm.vectors import integer_vectors, matrix, unpacked
from ratekit.operators.storage import stored

SCALE = 256
ANCHORS_PER_TILE = 512
CANDIDATES_PER_TILE = 2048
TILES_PER_GROUP = 4
# Anchor tiles whose heaps a task holds at once.
_HELD = 32
_LEAF = 32
_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven half-size products per level.

    Odd sizes are padded with zeros. Additions are exact modulo 2**64, so the
    product is exact whenever it fits 64 bits itself.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return _product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), dtype=np.int64)
    out[:m, :n] = p1 + p4 - p5 + p7
    out[:m, n:] = p3 + p5
    out[m:, :n] = p2 + p4
    out[m:, n:] = p1 - p2 + p3 + p6
    return out[:rows, :columns]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A plain product, in floating point where every partial sum is exact there."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class Heaps:
    """The best ``depth`` candidates of each row: higher scores first, then smaller ids."""

    def __init__(self, rows: int, depth: int):
        self.scores = np.full((rows, depth), _NONE)
        self.ids = np.zeros((rows, depth), dtype=np.int64)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in a matrix of scores, one column per id; ids ascend. ``scores`` is used up."""
        depth = self.scores.shape[1]
        found, names = [self.scores[rows]], [self.ids[rows]]
        every = np.arange(len(rows))
        for _ in range(min(depth, scores.shape[1])):
            best = scores.argmax(axis=1)  # the first of equal scores
            found.append(scores[every, best][:, None])
            names.append(ids[best][:, None])
            scores[every, best] = _NONE
        found, names = np.hstack(found), np.hstack(names)
        order = np.lexsort((names, ~found), axis=1)[:, :depth]
        self.scores[rows] = np.take_along_axis(found, order, 1)
        self.ids[rows] = np.take_along_axis(names, order, 1)


def _tiles(rows: DataFrame, count: int, size: int, width: int, slots: int = 0) -> DataFrame:
    """Rows (vec_id, label, components) in tiles of about ``size``, ids ascending within each.

    With ``slots``, rows also carry that many positive_ids and positive_scores.
    """
    lists = {"components": width} | ({"positive_ids": slots, "positive_scores": slots} if slots else {})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        part = pa.Table.from_batches(held).combine_chunks().sort_by("vec_id")
        columns = {"ids": part["vec_id"].to_numpy(), "labels": part["label"].to_numpy()}
        columns |= {name: matrix(part[name].combine_chunks(), n) for name, n in lists.items()}
        cut = {n: [v[i : i + size].tobytes() for i in range(0, len(part), size)] for n, v in columns.items()}
        number = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"tile": pa.array([number] * len(cut["ids"]), pa.int32())} | cut)

    schema = "tile int, ids binary, labels binary, " + ", ".join(f"{name} binary" for name in lists)
    dealt = rows.select("vec_id", "label", *lists).repartition(max(1, -(-count // size)))
    return dealt.mapInArrow(pack, schema)


def _meet(anchors: DataFrame, candidates: DataFrame, groups: int) -> DataFrame:
    """Every anchor tile beside every candidate tile, columns a_... and c_...

    Both sides are shuffled: the repeated anchors are far larger than the table they
    come from, whose size would else have them gathered and broadcast.
    """
    repeated = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
        F.xxhash64("ids").alias("anchor_tile"),
        *(F.col(c).alias(f"a_{c}") for c in anchors.columns if c != "tile"),
    )
    dealt = candidates.select(
        F.floor(F.col("tile") / TILES_PER_GROUP).cast("int").alias("group"),
        *(F.col(c).alias(f"c_{c}") for c in candidates.columns if c != "tile"),
    )
    return repeated.hint("merge").join(dealt.hint("merge"), "group").drop("group")


def _search(pairs: DataFrame, width: int, depth: int, slots: int, window: tuple[int, int]) -> DataFrame:
    """Best candidates of each anchor as each task finds them: (anchor_id, slot, vec_id, score).

    Without ``slots`` these are rows of the anchor's label; with them, rows of other
    labels whose scores lie in the window of the positive in that slot.
    """
    low, high = window

    def same_label(a: dict, c: dict, heaps: Heaps) -> None:
        for label in np.unique(a["labels"]):
            rows, columns = np.flatnonzero(a["labels"] == label), np.flatnonzero(c["labels"] == label)
            if len(columns):
                scores = strassen(a["components"][rows], c["components"][columns].T)
                scores[a["ids"][rows][:, None] == c["ids"][columns]] = _NONE
                heaps.offer(rows, scores, c["ids"][columns])

    def other_label(a: dict, c: dict, heaps: Heaps) -> None:
        scores = strassen(a["components"], c["components"].T)
        scores[a["labels"][:, None] == c["labels"]] = _NONE
        whole, rest = np.divmod(a["positive_scores"], 100)
        least, most = whole * low - (-rest * low // 100), whole * high + rest * high // 100
        for slot in range(slots):
            inside = (scores >= least[:, slot, None]) & (scores <= most[:, slot, None])
            rows = np.flatnonzero(inside.any(axis=1))
            if len(rows):
                heaps.offer(rows * slots + slot, np.where(inside[rows], scores[rows], _NONE), c["ids"])

    def found(ids: np.ndarray, heaps: Heaps) -> pa.RecordBatch:
        rows, places = np.nonzero(heaps.scores != _NONE)
        anchor, slot = np.divmod(rows, max(slots, 1))
        columns = [ids[anchor], slot.astype(np.int32), heaps.ids[rows, places], heaps.scores[rows, places]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = {"components": width, "positive_ids": slots, "positive_scores": slots}
        held: dict[int, tuple[np.ndarray, Heaps]] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                side = lambda s: {n[2:]: unpacked(v.as_buffer(), widths.get(n[2:])) for n, v in row.items() if n.startswith(s)}
                a, c, tile = side("a_"), side("c_"), row["anchor_tile"].as_py()
                if tile not in held:
                    if len(held) == _HELD:
                        yield found(*held.pop(next(iter(held))))
                    held[tile] = a["ids"].copy(), Heaps(len(a["ids"]) * max(slots, 1), depth)
                (other_label if slots else same_label)(a, c, held[tile][1])
        for ids, heaps in held.values():
            yield found(ids, heaps)

    return pairs.mapInArrow(search, "anchor_id long, slot int, vec_id long, score long")


def _best(found: DataFrame, depth: int) -> DataFrame:
    """The heaps of all tasks merged: ``rank`` from 1 for each anchor and slot."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Hard negatives of every anchor and positive in ``vectors`` (vec_id, embedding, label).

    Scores are inner products of the components floor(SCALE * x); higher ones come
    first, then smaller ids. A negative has another label and a score between
    ``window`` percent of the positive's score, bounds included. ``is_anchor`` is a
    condition on vec_id or label. Rows with a null id or label, or a vector that is
    null or holds null or non-finite components, take no part. Of rows that share an
    id, the one with the least label, then components, counts. Shorter vectors are
    filled up with zeros. Anchors without a positive, and positives without a
    negative in their window, give no row; an empty table gives an empty result.
    """
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("bigint").alias("label"), is_anchor.alias("is_anchor"))
    rows, width = integer_vectors(rows.dropna(subset=["vec_id", "label"]), SCALE)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "components", "is_anchor")).alias("r")).select("vec_id", "r.*")
    rows = stored(rows, "integer-vectors")
    anchors = rows.where("is_anchor")
    n_rows, n_anchors = rows.count(), anchors.count()
    groups = -(-max(n_rows, 1) // (CANDIDATES_PER_TILE * TILES_PER_GROUP))
    candidates = stored(_tiles(rows, n_rows, CANDIDATES_PER_TILE, width), "candidate-tiles")

    pairs = _meet(_tiles(anchors, n_anchors, ANCHORS_PER_TILE, width), candidates, groups)
    nearest = stored(_best(_search(pairs, width, positives, 0, window), positives), "positives")

    # Anchors with fewer positives get slots of score -1, whose window holds no score.
    ranked = F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score")))
    filled = lambda field, value: F.concat(F.col(f"p.{field}"), F.array_repeat(F.lit(value).cast("bigint"), positives - F.size("p")))
    slots = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranked.alias("p")).select(
        "vec_id", filled("vec_id", 0).alias("positive_ids"), filled("score", -1).alias("positive_scores")
    )
    tiles = _tiles(anchors.join(slots, "vec_id"), n_anchors, ANCHORS_PER_TILE, width, positives)
    found = _best(_search(_meet(tiles, candidates, groups), width, negatives, positives, window), negatives)
    named = nearest.select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return found.join(named, ["anchor_id", "slot"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
