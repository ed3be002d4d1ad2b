"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language over all labelled rows and keeps one
log-probability matrix of 2**BUCKET_BITS rows and one column per language. Its
size depends on the number of languages only (256 KB each), so it is broadcast.
Scoring multiplies the sparse n-gram counts of a block of texts with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
PREDICTION = "lang string, score double"

# Code points scored at once; bounds the memory of a block, whatever the text lengths.
_BLOCK = 1 << 19
_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray  # (2**BUCKET_BITS, number of languages)


def _letters(text: str | None) -> str:
    """Lower-case words between single spaces; empty when there is no letter."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    return f" {words} " if any(map(str.isalpha, words)) else ""


def _blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, n-gram bucket) pairs of all texts, in blocks of bounded size.

    A text longer than a block is cut; its pieces overlap, so no n-gram is lost.
    """
    overlap = max(ORDERS) - 1
    pieces: list[str] = []
    owners: list[int] = []
    held = 0
    for number, text in enumerate(texts):
        for start in range(0, len(text), _BLOCK):
            piece = text[start : start + _BLOCK + overlap]
            pieces.append(piece)
            owners.append(number)
            held += len(piece)
            if held >= _BLOCK:
                yield _buckets(pieces, owners)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _buckets(pieces, owners)


def _buckets(pieces: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pieces])
    piece_no = np.repeat(np.arange(len(pieces)), lengths)
    codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    grams = np.zeros(len(codes), dtype=np.uint64)
    found, texts = [], []
    for order in range(1, max(ORDERS) + 1):
        grams = grams[: len(codes) - order + 1] * np.uint64(0x100000001B3) + codes[order - 1 :] + np.uint64(order)
        if order in ORDERS:
            whole = piece_no[: len(grams)] == piece_no[order - 1 :]
            found.append(((grams[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            texts.append(piece_no[: len(grams)][whole])
        if len(grams) <= 1:
            break
    return np.asarray(owners)[np.concatenate(texts)], np.concatenate(found)


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            letters = [_letters(t) for t in texts]
            counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
            for _, buckets in _blocks(letters):
                counts += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": language, "bucket": seen, "n": counts[seen]})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on every row with a text and a language; other rows are skipped.

    Without any such row, or without letters in them, the model knows no
    language and calls every text undetermined.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (
        rows.mapInPandas(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    documents = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(set(counts["lang"])))
    matrix = np.ones((1 << BUCKET_BITS, len(languages)))
    columns = counts["lang"].map({l: i for i, l in enumerate(languages)}).to_numpy(dtype=np.int64)
    matrix[counts["bucket"].to_numpy(dtype=np.int64), columns] += counts["n"].to_numpy(dtype=np.float64)
    prior = np.array([documents[l] for l in languages], dtype=np.float64)
    return LanguageModel(
        languages,
        np.log(prior / max(prior.sum(), 1)),
        np.log(matrix / matrix.sum(axis=0)).astype(np.float32),
    )


def score_texts(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    """Most probable language of each text and its posterior probability."""
    letters = [_letters(t) for t in texts]
    known = np.array([bool(t) for t in letters], dtype=bool) & bool(model.languages)
    if not known.any():
        return pd.DataFrame({"lang": [UNDETERMINED] * len(letters), "score": 0.0})
    log_p = np.tile(model.log_prior, (len(letters), 1))
    for owners, buckets in _blocks(letters):
        # One sparse row per text and bucket; the product with the matrix sums its rows.
        cells, counts = np.unique(owners << BUCKET_BITS | buckets, return_counts=True)
        rows, weighted = cells >> BUCKET_BITS, model.log_likelihood[cells & ((1 << BUCKET_BITS) - 1)] * counts[:, None]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        log_p[rows[first]] += np.add.reduceat(weighted.astype(np.float64), first, axis=0)
    best = log_p.argmax(axis=1)
    score = 1 / np.exp(log_p - log_p.max(axis=1, keepdims=True)).sum(axis=1)
    names = np.array(model.languages, dtype=object)[best]
    return pd.DataFrame({"lang": np.where(known, names, UNDETERMINED), "score": np.where(known, score, 0.0)})


def predict(df: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang, score) for the text column of ``df``.

    Null texts and texts without a letter are ``und`` with score 0; ties go to
    the language first in code point order.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return score_texts(shared.value, texts)

    return predicted(F.col(text))
