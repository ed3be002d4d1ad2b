"""Jobs over whole tables against plain Python, column by column, on the smallest tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratekit.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return by_id(spark.read.parquet(f"{sf0001}/documents.parquet"))


def by_id(df) -> dict:
    found = df.collect()
    rows = {r["doc_id"]: r for r in found}
    assert len(rows) == len(found)
    return rows


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def test_languages(spark, sf0001, docs):
    found = by_id(jobs.document_languages(spark, sf0001))
    assert found.keys() == docs.keys()
    judged = []
    for i, r in found.items():
        assert r["held_out"] == (checksum(i) % 3 == 1)
        assert 0 <= r["score"] <= 1
        letters = any(map(str.isalpha, docs[i]["text"] or ""))
        assert (r["lang_pred"] == "und") == (not letters)
        if r["held_out"] and letters and docs[i]["lang"]:
            judged.append(r["lang_pred"] == docs[i]["lang"])
    assert np.mean(judged) > 0.95


SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def test_secrets(spark, sf001):
    docs = by_id(spark.read.parquet(f"{sf001}/documents.parquet"))  # the smallest table has no secrets
    found = by_id(jobs.document_secrets(spark, sf001))
    assert found.keys() == docs.keys()
    seen = Counter()
    for i, r in found.items():
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(SECRETS.items()):
            matches = [m for m in re.finditer(pattern, docs[i]["text"] or "") if len(m[group]) >= least]
            assert r[f"n_{kind}"] == len(matches)
            seen[kind] += len(matches)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in matches]
        base = [name for *_, name in sorted(spans)]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r["spans"].split(",")) or not base
    assert seen.total() > 0


def test_quality(spark, sf0001, docs):
    found = by_id(jobs.document_quality(spark, sf0001))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        text = docs[i]["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines, duplicates = set(), 0
        for line in text.split("\n"):
            duplicates += bool(WORD.search(line)) and line in lines
            lines.add(line)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated), failed)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
        assert not (failed and r["kept"])


def test_mixture(spark, sf0001, docs):
    found = by_id(jobs.source_mixture(spark, sf0001))
    assert found.keys() == docs.keys()
    size = {i: len(WORD.findall(d["text"] or "")) for i, d in docs.items()}
    total = defaultdict(int)
    for i, d in docs.items():
        total[d["source"]] += size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(total.values())
    while True:
        share = left / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if share * weight[s] > 2 * total[s]}
        if not above:
            break
        target |= {s: 2.0 * total[s] for s in above}
        left -= sum(target[s] for s in above)
        free -= above
    target |= {s: share * weight[s] for s in free}
    taken = defaultdict(int)
    for i, r in found.items():
        source = docs[i]["source"]
        assert (r["size"], r["source_size"]) == (size[i], total[source])
        assert r["target"] == pytest.approx(target[source])
        assert r["taken"] <= 2 * size[i]
        taken[source] += r["taken"]
    longest = {s: max(size[i] for i, d in docs.items() if d["source"] == s) for s in order}
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in order)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing(spark, sf0001, docs):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, sf0001).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == docs.keys()
    for i, parts in pieces.items():
        ids = np.array([*tokenizer.encode(docs[i]["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        parts.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(len(parts)))
        assert [r["start"] for r in parts] == np.cumsum([0, *(r["length"] for r in parts)])[:-1].tolist()
        assert sum(r["length"] for r in parts) == len(ids)
        assert all(r["length"] == 2048 for r in parts[1:])
        for r in parts:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_fingerprints(spark, sf0001, docs):
    found = by_id(jobs.document_fingerprints(spark, sf0001))
    assert found.keys() == docs.keys()
    order = sorted(docs)
    prints = {}
    for i, following in zip(order, [*order[1:], order[0]]):
        text, after = docs[i]["text"] or "", docs[following]["text"] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        r = found[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]


def test_toxicity(spark, sf0001, docs):
    found = by_id(jobs.document_toxicity(spark, sf0001))
    assert found.keys() == docs.keys()
    for i, r in found.items():
        assert r["held_out"] == (checksum(i) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
