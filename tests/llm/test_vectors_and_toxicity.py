"""Hard negatives, vector codes and toxicity against brute force, odd rows included.

All vectors, texts and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratekit.llm import hard_negatives, toxicity, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def vectors(seed: int, n: int, width: int = 12) -> list[tuple]:
    """Coarse components, so that equal scores and common prefixes occur."""
    pick = random.Random(seed)
    rows = [(i, [pick.randint(-3, 6) / 4 for _ in range(width)], pick.randint(0, 3), "x") for i in range(n)]
    rows += [(n + i, rows[5][1], rows[5][2], None) for i in range(20)]  # copies of one vector
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * width, [1.0, None], [inf] * width, [0.5], [1e300, -1e300]]
    return rows + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(2000, rows[3][1], None, "x"), rows[7]]


def whole(row: tuple) -> bool:
    return row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1])


def integers(rows: list[tuple], scale: int, width: int) -> np.ndarray:
    limit = 1 << 26
    filled = np.array([[*r[1], *[0.0] * (width - len(r[1]))] for r in rows]) * scale
    return np.clip(np.floor(filled), -limit, limit).astype(np.int64)


@pytest.mark.parametrize("shape", [(33, 64, 70), (100, 65, 1), (1, 1, 1), (130, 131, 133), (0, 64, 50)])
def test_strassen_is_exact(shape):
    m, k, n = shape
    pick = np.random.default_rng(1)
    for reach in (100, 1 << 26):
        a, b = pick.integers(-reach, reach, (m, k)), pick.integers(-reach, reach, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def mined(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    kept = sorted({r[0]: r for r in rows if whole(r) and r[2] is not None}.values())
    x, ids, labels = integers(kept, 256, 12), [r[0] for r in kept], [r[2] for r in kept]
    out = []
    for i, anchor in enumerate(ids):
        if anchor % 5:
            continue
        scores = (x @ x[i]).tolist()
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:positives]:
            inside = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(anchor, ids[p], r, ids[j], scores[p], scores[j]) for r, j in enumerate(inside[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TILE", 7)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_TILE", 30)
    monkeypatch.setattr(hard_negatives, "_HELD", 2)
    rows = vectors(1, 200)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    expected = mined(rows, 5, 3)
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_repeated_anchor_tiles_are_not_broadcast(spark):
    tile = spark.createDataFrame([(0, b"made up", b"made up", b"made up")], "tile int, ids binary, labels binary, components binary")
    met = hard_negatives._meet(tile, tile, 1000)
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert met.count() == 1


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def coded(rows: list[tuple]) -> list[tuple]:
    kept = sorted((r for r in rows if whole(r)), key=lambda r: (r[0], r[1]))
    codes, books, error = [], [], np.zeros(len(kept), dtype=np.int64)
    for part in np.split(integers(kept, 1024, 12), 4, axis=1):
        book = part[:256].copy()
        for _ in range(4):
            nearest = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            for k in set(nearest):
                book[k] = part[nearest == k].sum(0) // (nearest == k).sum()
        distance = ((part[:, None] - book) ** 2).sum(2)
        codes.append(distance.argmin(1))
        error += distance.min(1)
        books += book.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    by_label = {r[2]: sum(int(e) for e, q in zip(error, kept) if q[2] == r[2]) for r in kept}
    text = ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(kept))]
    return [(r[0], t, int(e), by_label[r[2]], digest) for r, t, e in zip(kept, text, error)]


@pytest.mark.parametrize("leaves", [1 << 12, 3])
def test_vector_codes_match_brute_force(spark, leaves, monkeypatch):
    monkeypatch.setattr(vector_codes, "_LEAVES", leaves)
    rows = vectors(2, 400)
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).drop("label")
    assert sorted(tuple(r) for r in found.collect()) == sorted(coded(rows))


def test_vector_codes_of_few_rows_and_none(spark):
    rows = vectors(3, 10)[:3]
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).drop("label")
    assert sorted(tuple(r) for r in found.collect()) == sorted(coded(rows))
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_entries_in_a_deep_trie():
    pick = np.random.default_rng(4)
    parts = np.unique(pick.integers(-2, 3, (9000, 8)), axis=0)
    entries = pick.integers(-2, 3, (256, 8))
    index, distance = vector_codes.nearest_entries(parts, entries)
    every = ((parts[:, None] - entries) ** 2).sum(2)
    assert (index == every.argmin(1)).all() and (distance == every.min(1)).all()


TEXTS = "text string, toxic int, score string, terms string"


def made_up_texts(seed: int, n: int) -> list[tuple]:
    pick = random.Random(seed)
    words = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ne") for b in ("ra", "so", "ti", "vo", "ze", "fu")]
    rows = []
    for _ in range(n):
        toxic = pick.random() < 0.2
        text = [pick.choice(words) for _ in range(40)] + (["Grobian"] if toxic else [])
        pick.shuffle(text)
        rows.append((" ".join(text), int(toxic), "s", None))
    return rows


def test_toxicity_tells_held_out_texts_apart(spark):
    rows = made_up_texts(1, 600)
    model = toxicity.train(spark.createDataFrame([*rows, (None, 1, None, None), ("unlabelled", None, None, None)], TEXTS))
    held_out = made_up_texts(2, 100)
    odd = [(None, 0, None, None), ("", 0, None, None), ("12 %", 0, None, None), ("grobian " * 200_000, 1, None, None)]
    docs = spark.createDataFrame([*held_out, *odd, held_out[0]], TEXTS)
    found = toxicity.score(docs, model)
    assert found.columns == ["text", "toxic", "terms", "score"]
    found = found.collect()
    assert len(found) == len(held_out) + len(odd) + 1
    assert all(0 <= r["score"] <= 1 for r in found)
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in found)


@pytest.mark.parametrize("rows, expected", [([], 0.0), ([("a b", 1, None, None)], 1.0), ([("a", 1, None, None), ("a", 0, None, None)], 0.5)])
def test_toxicity_without_evidence(spark, rows, expected):
    model = toxicity.train(spark.createDataFrame(rows, TEXTS))
    scored = toxicity.score(spark.createDataFrame([("a b", None, None, None)], TEXTS), model).collect()
    assert [r["score"] for r in scored] == [expected]


def test_label_sample_is_bounded_and_repeatable(spark):
    labels = spark.range(5000).withColumnRenamed("id", "doc_id")
    assert toxicity.sample_labels(labels, 5000).count() == 5000
    drawn = [r["doc_id"] for r in toxicity.sample_labels(labels, 500).collect()]
    assert 400 < len(drawn) < 600
    assert drawn == [r["doc_id"] for r in toxicity.sample_labels(labels, 500).collect()]
