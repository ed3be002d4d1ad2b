"""Pack documents into training sequences by fitting length patterns to the histogram.

Only the histogram of piece lengths (one number per length up to the capacity)
reaches the driver. There, patterns of up to three lengths that fill a sequence
are enumerated, non-negative least squares finds how often each should repeat,
and the rounded rest is packed best-fit, longest first. The plan comes back as a
small table of slots, to which the pieces are joined by length and rank.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.storage import stored


CAPACITY = 2048
BINS = 256
END_OF_DOCUMENT = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_BLOCKS = 4096

# Text that stands for one id of its own, the one after the ranks.
END_MARKER = "<|endoftext|>"
# White space that the fast encoder's pattern can't cross; such texts take the slower one.
_LONG_SPACE = re.compile(r"\s{50000}")

# How byte-level BPE of this vocabulary family cuts text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_encoder(ranks_path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids.

    ``ranks_path`` names a byte-level BPE rank file (.tiktoken). The same vocabulary
    as a .json file stands beside it.
    """
    import tiktoken
    import tokenizers

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_MARKER: len(ranks)})

    def encode(text: str) -> np.ndarray:
        if _LONG_SPACE.search(text):
            slow = tokenizers.Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


def token_pieces(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize (doc_id, text) and cut what exceeds ``capacity``.

    Every document ends with the id END_OF_DOCUMENT, so a null or empty text is
    one piece of length 1. Of a document over ``capacity`` the first piece is the
    shorter one. ``ranks_path`` is a byte-level BPE rank file on every machine,
    by default the 50k vocabulary in TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_encoder(ranks_path)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.append(encode(text or ""), END_OF_DOCUMENT).astype("<u4")
                first = len(ids) % capacity
                bounds = [*([0] if first else []), *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    out.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    scale = max(np.abs(b).max(initial=0), 1.0)
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        entering = int(gradient.argmax())
        if gradient[entering] <= tolerance * scale:
            break
        active[entering] = True
        while True:
            columns = np.flatnonzero(active)
            solution = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if solution.min() > 0:
                break
            falling = solution <= 0
            now = x[columns]
            step = (now[falling] / np.maximum(now[falling] - solution[falling], 1e-300)).min()
            x[columns] = now + step * (solution - now)
            gone = columns[(x[columns] <= tolerance * scale) & falling]
            x[gone] = 0
            active[gone] = False
            if not active.any():
                return x
        x[:] = 0
        x[columns] = solution
    return x


def length_patterns(bins: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` with one, two or three parts, longest part first."""
    pairs = [(bins - b, b) for b in range(1, bins // 2 + 1)]
    triples = [(bins - b - c, b, c) for c in range(1, bins // 3 + 1) for b in range(c, (bins - c) // 2 + 1)]
    return [(bins,), *pairs, *triples]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, bins: int = BINS) -> list[tuple[tuple[int, ...], int]]:
    """Pack a histogram of lengths: a list of (lengths in one sequence, repeats).

    Lengths are rounded up to ``bins`` widths for the fit only, so every pattern
    fits; the space this leaves is filled by the pieces that remain.
    """
    width = -(-capacity // bins)
    bins = capacity // width
    left = {length: n for length, n in histogram.items() if n > 0}
    in_bin: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left):
        in_bin[-(-length // width)].append(length)
    patterns = [p for p in length_patterns(bins) if all(b in in_bin for b in p)]
    wanted = np.zeros(bins + 2)
    for b, lengths in in_bin.items():
        wanted[b] = sum(left[n] for n in lengths)
    plan: dict[tuple[int, ...], int] = defaultdict(int)
    if patterns:
        a = np.zeros((bins + 2, len(patterns)))
        for column, pattern in enumerate(patterns):
            for b in pattern:
                a[b, column] += 1
        repeats = np.floor(nonnegative_least_squares(a, wanted) + 1e-6).astype(np.int64)
        for column in np.argsort(-repeats, kind="stable"):
            _take(patterns[column], int(repeats[column]), capacity, in_bin, left, plan)
    return _best_fit(left, plan, capacity)


def _take(pattern: tuple[int, ...], repeats: int, capacity: int, in_bin, left: dict[int, int], plan) -> None:
    """Fill ``repeats`` sequences of a pattern.

    All parts but the last take the longest lengths of their bins, and the last the
    length that fills the sequence. Where there is none, the pattern ends early and its
    pieces are left for best-fit packing.
    """
    while repeats > 0:
        lengths: list[int] = []
        for place, b in enumerate(pattern, 1):
            longest = capacity - sum(lengths)
            choice = reversed(in_bin[b]) if place < len(pattern) else [longest]
            length = next((n for n in choice if left.get(n, 0) > lengths.count(n)), None)
            if length is None:
                return
            lengths.append(length)
        n = min(repeats, *(left[length] // lengths.count(length) for length in lengths))
        for length in lengths:
            left[length] -= n
        plan[tuple(lengths)] += n
        repeats -= n


def _best_fit(left: dict[int, int], plan, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place the remaining lengths, longest first, where they leave the least space."""
    by_space: list[dict[tuple[int, ...], int]] = [defaultdict(int) for _ in range(capacity + 1)]
    for lengths, n in plan.items():
        by_space[capacity - sum(lengths)][lengths] += n
    for length in sorted(left, reverse=True):
        n = left[length]
        while n > 0:
            space = next((s for s in range(length, capacity) if by_space[s]), None)
            if space is None:
                each = min(capacity // length, n)
                by_space[capacity - each * length][(length,) * each] += n // each
                n %= each
                continue
            lengths, there = by_space[space].popitem()
            used = min(n, there)
            if there > used:
                by_space[space][lengths] = there - used
            by_space[space - length][(*lengths, length)] += used
            n -= used
    return [(lengths, n) for group in by_space for lengths, n in group.items()]


def slot_table(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: ranks from ``first`` to ``last`` of a
    length fill ``each`` places in sequences from ``sequence`` on, from ``offset``."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            first = taken[length]
            taken[length] += each * repeats
            rows.append((length, first, taken[length] - 1, each, sequence, offset))
            offset += each * length
        sequence += repeats
    return pd.DataFrame(rows, columns=["slot_length", "first", "last", "each", "sequence", "slot_offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    Ranks within a length are counted in hash blocks, so a length that a third of
    all pieces share is spread over many tasks. The slot table has some thousand
    rows at any input size, since it depends on the histogram only.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = slot_table(plan_sequences(histogram, capacity))
    slots = spark.createDataFrame(
        slots, "slot_length long, first long, last long, each long, sequence long, slot_offset long"
    )
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_BLOCKS)))
    before = (
        blocked.groupBy("length", "block")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n"))
        .drop("n")
    )
    in_block = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    rank = F.col("before") + F.row_number().over(in_block) - 1
    ranked = blocked.join(before, ["length", "block"]).withColumn("rank", rank)
    place = F.col("rank") - F.col("first")
    return ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first"), F.col("last")),
    ).select(
        *pieces.columns,
        (F.col("sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("slot_offset") + place % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack (doc_id, text): one row per piece with its place."""
    return pack(stored(token_pieces(docs, ranks_path, capacity), "token-pieces"), capacity)
