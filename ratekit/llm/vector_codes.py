"""Vector code compression: one byte per quarter of a vector, by product quantization.

Each of the PARTS equal parts of a vector is replaced by the index of its nearest
codebook entry. Codebooks are fitted by rounds of exact integer means.

The nearest entries are found by walking a lexicographic trie over the distinct
parts of a block, depth first. A node holds the distances from its prefix to all
entries, summed over the prefix's dimensions, so parts with a common prefix share
that work. A leaf takes the least distance and adds its part, times its number of
rows, to that entry's sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.llm.vectors import integer_vectors, matrix, unpacked
from ratekit.operators.joins import broadcast_if_small
from ratekit.operators.storage import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Leaves below one node that are expanded together; bounds the distances held.
_LEAVES = 1 << 12
# Totals per label that are broadcast; more are joined by a shuffle.
MAX_LABEL_ROWS = 100_000


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (ties: the lower index) and the squared distance.

    ``parts`` are distinct rows in lexicographic order.
    """
    count, width = parts.shape
    reach = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    if 4 * reach * reach * width < 2**31:
        parts, entries = parts.astype(np.int32), entries.astype(np.int32)
    columns = np.ascontiguousarray(entries.T)
    # opens[i, d]: leaf i is the first below its node of depth d + 1.
    opens = np.ones((count, width), dtype=bool)
    np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1, out=opens[1:])
    index, distance = np.empty(count, dtype=np.int64), np.empty(count, dtype=np.int64)
    nodes = [(0, count, 0, np.zeros((1, len(entries)), dtype=parts.dtype))]
    while nodes:
        start, end, depth, shared = nodes.pop()
        if end - start > _LEAVES:
            children = np.append(start + np.flatnonzero(opens[start:end, depth]), end)
            below = []
            while start < end:
                last = int(children[np.searchsorted(children, start + _LEAVES, side="right") - 1])
                if last > start:  # several children, expanded together
                    below.append((start, last, depth, shared))
                else:
                    last = int(children[np.searchsorted(children, start, side="right")])
                    below.append((start, last, depth + 1, shared + (parts[start, depth] - columns[depth]) ** 2))
                start = last
            nodes.extend(reversed(below))
            continue
        sums, parent = shared, np.zeros(end - start, dtype=np.int64)
        for d in range(depth, width):
            opening = opens[start:end, d].copy()
            opening[0] = True
            first = np.flatnonzero(opening)
            step = parts[start + first, d][:, None] - columns[d]
            step *= step
            step += sums if len(sums) == len(first) else sums[parent[first]]
            sums, parent = step, np.cumsum(opening) - 1
        sums = sums[parent]
        index[start:end] = sums.argmin(axis=1)
        distance[start:end] = sums.min(axis=1)
    return index, distance


def distinct_parts(components: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: its distinct parts in order, each row's place among them, and their counts."""
    for part in np.split(components, PARTS, axis=1):
        order = np.lexsort(part.T[::-1])
        ranked = part[order]
        new = np.ones(len(part), dtype=bool)
        new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
        place = np.empty(len(part), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        yield ranked[new], place, np.bincount(place)


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round; entries without parts stay as they are."""
    _, size, width = codebooks.shape
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, size, width + 1), dtype=np.int64)
        for batch in batches:
            for position, parts, counts in zip(*(batch[c] for c in ("position", "parts", "counts"))):
                position, parts, counts = position.as_py(), unpacked(parts.as_buffer(), width), unpacked(counts.as_buffer())
                index, _ = nearest_entries(parts, shared.value[position])
                np.add.at(sums[position], index, np.column_stack([parts * counts[:, None], counts]))
        position, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(position), pa.array(entry), pa.array(list(sums[position, entry]), pa.list_(pa.int64()))],
            ["position", "entry", "sums"],
        )

    partial = blocks.mapInArrow(add_up, "position long, entry long, sums array<long>")
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1)))
    after = codebooks.copy()
    # One row per entry, whatever the input's size.
    for position, entry, sums in partial.groupBy("position", "entry").agg(total.alias("sums")).collect():
        after[position, entry] = np.array(sums[:-1]) // sums[-1]
    return after


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of ``vectors`` (vec_id, embedding, label) and their errors.

    Components are floor(SCALE * x). The codebooks start as the parts of the ENTRIES
    smallest ids (of all rows, if there are fewer) and are improved in ROUNDS rounds.
    Each row gets its ``code`` in two hex digits per part, the squared distance
    ``error``, the sum of errors over its label (nulls together), and the digest of
    all codebook entries. Rows whose vector is null or holds null or non-finite
    components are left out. Repeated rows count each. Shorter vectors, and lengths
    that PARTS doesn't divide, are filled up with zeros. An empty table gives an
    empty result.
    """
    rows, width = integer_vectors(vectors.select("vec_id", "label", "embedding"), SCALE, multiple=PARTS)
    rows = stored(rows, "integer-vectors")
    first = rows.select("vec_id", "components").orderBy("vec_id", "components").limit(ENTRIES).collect()
    start = np.array([r["components"] for r in first], dtype=np.int64).reshape(-1, PARTS, width // PARTS)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [(parts.tobytes(), counts.tobytes()) for parts, _, counts in distinct_parts(matrix(batch["components"], width))]
                parts, counts = zip(*found)
                yield pa.RecordBatch.from_pydict({"position": list(range(PARTS)), "parts": parts, "counts": counts})

    if len(first):
        blocks = stored(rows.select("components").mapInArrow(collapse, "position long, parts binary, counts binary"), "distinct-parts")
        for _ in range(ROUNDS):
            codebooks = _next_codebooks(blocks, codebooks)
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = np.empty((batch.num_rows, PARTS), dtype=np.uint8), np.zeros(batch.num_rows, dtype=np.int64)
            for position, (parts, place, _) in enumerate(distinct_parts(matrix(batch["components"], width))):
                index, distance = nearest_entries(parts, shared.value[position])
                codes[:, position] = index[place]
                error += distance[place]
            code = [c.tobytes().hex() for c in codes]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(code, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"]
            )

    label = rows.schema["label"].dataType.simpleString()
    coded = stored(rows.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(totals, MAX_LABEL_ROWS), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"
    )
