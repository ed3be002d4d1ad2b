"""Delete passages that an earlier document already has, by aligning pairs of documents.

Runs of lines that reach MIN_WORDS words are hashed. Such a hash is rare unless
a passage repeats, and every passage of that length contains one. Each repeated
hash links its later documents to the first one that has it, so a passage shared
by n documents gives n - 1 pairs. A patience diff aligns the lines of each pair,
and the aligned blocks of at least MIN_WORDS words leave the later document. So do
the common runs of that length which no alignment can hold, as their order differs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.operators.storage import stored


MIN_WORDS = 50
_KEY = ["line_doc", "line_text"]
_NO_ID = -(2**63)


def _with_key(docs: DataFrame) -> DataFrame:
    """Key of a document: its id (null first) and its text's hash."""
    return docs.withColumns(
        {"line_doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)), "line_text": F.xxhash64("text")}
    )


def _runs(
    hashes: np.ndarray, words: np.ndarray, min_words: int, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, last line and hash of the shortest run with ``min_words`` words from each of ``starts``."""
    reached = np.cumsum(words)
    ends = np.searchsorted(reached, reached[starts] - words[starts] + min_words)
    starts, ends = starts[ends < len(words)], ends[ends < len(words)]
    # Polynomial prefix hashes; the power that a run's position adds is divided out again.
    powers = np.cumprod(np.full(len(words) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
    inverses = np.cumprod(np.full(len(words) + 1, pow(0x9E3779B97F4A7C15, -1, 2**64), dtype=np.uint64))
    mixed = (hashes.view(np.uint64) ^ (hashes.view(np.uint64) >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(words > 0, mixed, 0).astype(np.uint64) * powers[:-1])])
    return starts, ends, ((prefix[ends + 1] - prefix[starts]) * inverses[starts]).view(np.int64)


def _run_hashes(hashes: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """A hash for each line that starts a run of lines with ``min_words`` words."""
    return _runs(hashes, words, min_words, np.flatnonzero(words > 0))[2]


def _common_runs(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Line ranges of ``later`` that runs of ``min_words`` words found anywhere in ``earlier`` cover.

    A line of a longer common run lies in the shortest one that starts at it, or in
    the shortest one that ends where the longer run does. So both kinds are looked up.
    """
    words_of = dict(zip(later, words))
    # A line that only the earlier text has ends every run, so that no run with it is found.
    sides = [(earlier, [words_of.get(h, min_words) for h in earlier]), (later, words)]
    (a, a_words), (b, b_words) = ((np.array(h, dtype=np.int64), np.array(w, dtype=np.int64)) for h, w in sides)
    steps = np.zeros(len(b) + 1, dtype=np.int64)
    for way in (1, -1):
        known = _runs(a[::way], a_words[::way], min_words, np.arange(len(a)))[2]
        starts, ends, runs = _runs(b[::way], b_words[::way], min_words, np.arange(len(b)))
        shared = np.isin(runs, known)
        first, last = starts[shared], ends[shared]
        if way < 0:
            first, last = len(b) - 1 - last, len(b) - 1 - first
        np.add.at(steps, first, 1)
        np.add.at(steps, last + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    return [(int(s), int(e)) for s, e in edges.reshape(-1, 2)]


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest chain of pairs, ordered by the first number, whose second rises too."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1] = [j]
        ends[at : at + 1] = [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def common_blocks(
    earlier: list[int], later: list[int], words: list[int], min_words: int = MIN_WORDS
) -> list[tuple[int, int]]:
    """Line ranges [start, end) of ``later`` that aligned blocks cover.

    Lines found once in both documents anchor the alignment (patience diff), which
    runs again on what is left, so that moved passages are found too. When such
    lines give no block any more, every other common run of ``min_words`` words is
    added, wherever it stands and however often its lines occur.
    """
    if earlier == later:
        return [(0, len(later))] if sum(words) >= min_words else []
    open_lines = [n > 0 for n in words]
    in_earlier = {h: j for j, h in enumerate(earlier)}
    times_earlier = Counter(earlier)
    found: list[tuple[int, int]] = []
    while True:
        times_later = Counter(h for h, free in zip(later, open_lines) if free)
        anchors = [
            (i, in_earlier[h])
            for i, h in enumerate(later)
            if open_lines[i] and times_earlier[h] == times_later[h] == 1
        ]
        blocks, end = [], 0
        for i, j in longest_increasing(anchors):
            if i < end:
                continue
            start, back = i, j
            while start > end and back > 0 and later[start - 1] == earlier[back - 1]:
                start, back = start - 1, back - 1
            end, on = i + 1, j + 1
            while end < len(later) and on < len(earlier) and later[end] == earlier[on]:
                end, on = end + 1, on + 1
            if sum(n for n, free in zip(words[start:end], open_lines[start:end]) if free) >= min_words:
                blocks.append((start, end))
        if not blocks:
            break
        for start, end in blocks:
            open_lines[start:end] = [False] * (end - start)
        found += blocks
    if any(free and h in in_earlier for h, free in zip(later, open_lines)):
        found += _common_runs(earlier, later, words, min_words)
    return sorted(found)


def repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges to delete: (line_doc, line_text, blocks) of each document that has any."""
    lines = F.split("text", "\n", -1)
    clean = F.transform(lines, lambda l: F.xxhash64(F.trim(l)))
    words = F.transform(lines, lambda l: F.regexp_count(l, F.lit(r"[^\x20\x09-\x0D]+")))
    table = stored(
        _with_key(docs.where(F.col("text").isNotNull()).select("doc_id", "text")).select(
            *_KEY, clean.alias("hashes"), words.alias("words")
        ),
        "document-lines",
    )

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                np.unique(_run_hashes(np.asarray(h, dtype=np.int64), np.asarray(w, dtype=np.int64), min_words))
                for h, w in zip(batch["hashes"], batch["words"])
            ]
            counts = [len(f) for f in found]
            yield pd.DataFrame(
                {c: np.repeat(batch[c].to_numpy(), counts) for c in _KEY}
                | {"run": np.concatenate(found) if found else np.zeros(0, np.int64)}
            )

    holders = stored(table.mapInPandas(runs, "line_doc long, line_text long, run long"), "line-runs")
    first = (
        holders.groupBy("run")
        .agg(F.min(F.struct(*_KEY)).alias("first"), F.max(F.struct(*_KEY)).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("run", F.col("first.line_doc").alias("first_doc"), F.col("first.line_text").alias("first_text"))
    )
    pairs = (
        holders.join(first, "run")
        .where((F.col("line_doc") != F.col("first_doc")) | (F.col("line_text") != F.col("first_text")))
        .select(*_KEY, "first_doc", "first_text")
        .distinct()
    )
    earlier = table.select(
        F.col("line_doc").alias("first_doc"), F.col("line_text").alias("first_text"), F.col("hashes").alias("earlier")
    ).dropDuplicates(["first_doc", "first_text"])
    later = table.dropDuplicates(_KEY)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [
                [{"start": s, "end": e} for s, e in common_blocks(a.tolist(), b.tolist(), w.tolist(), min_words)]
                for a, b, w in zip(batch["earlier"], batch["hashes"], batch["words"])
            ]
            yield batch[_KEY].assign(blocks=blocks)

    aligned = pairs.join(later, _KEY).join(earlier, ["first_doc", "first_text"]).select(*_KEY, "hashes", "words", "earlier")
    return (
        aligned.mapInPandas(align, "line_doc long, line_text long, blocks array<struct<start:int,end:int>>")
        .where(F.size("blocks") > 0)
        .groupBy(*_KEY)
        .agg(F.flatten(F.collect_list("blocks")).alias("blocks"))
    )


def drop_repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``, and ``n_deleted`` lines.

    Documents rank by doc_id (null first), then by a hash of their text; the
    first one keeps a passage. Rows that repeat both are one document and change
    alike. Lines are equal if they are after trimming. Null, empty and short texts stay as they are; a text that
    an earlier document has as a whole becomes empty. Other columns pass through.
    """
    blocks = repeated_blocks(docs, min_words)
    kept = F.filter(
        F.split("text", "\n", -1),
        lambda line, i: ~F.exists("blocks", lambda b: (i >= b["start"]) & (i < b["end"])),
    )
    deleted = F.size(F.split("text", "\n", -1)) - F.size(kept)
    others = [c for c in docs.columns if c != "text"]
    return (
        _with_key(docs.select("doc_id", "text", F.struct(*others).alias("row")))
        .join(blocks, _KEY, "left")
        .select(
            "row",
            F.when(F.col("blocks").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.when(F.col("blocks").isNull(), 0).otherwise(deleted).cast("bigint").alias("n_deleted"),
        )
        .select("row.*", "text", "n_deleted")
    )
