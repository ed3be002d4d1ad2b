"""Certifier cause-of-death text: term counts and a chapter classifier.

Text is Unicode NFKC-normalized and lower-cased (ligatures split, non-breaking
spaces become spaces), then cut into terms, each a maximal run of letters.
Python's ``unicodedata`` does the normalization inside an Arrow-batched pandas
UDF, since Spark has no NFKC function; the term split and all counting run
as built-in Spark expressions and aggregates.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratekit.functions.expressions import safe_ratio
from ratekit.session import ship_library_code

ship_library_code()

LETTER_RUN = r"\p{L}+"


@F.pandas_udf(StringType())
def normalize_text(texts: pd.Series) -> pd.Series:
    """NFKC normalization followed by lower-casing; null stays null."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).lower())


def terms(text: Column) -> Column:
    """Distinct terms of a text, as an array (case and spacing do not matter)."""
    return F.array_distinct(F.regexp_extract_all(normalize_text(text), F.lit(LETTER_RUN), 0))


def chapter_terms(coded: DataFrame) -> DataFrame:
    """Records per (chapter_code, term) among records whose text has the term.

    ``coded`` holds records with ``cause_text`` and ``chapter_code``; each
    record counts at most once per term.
    """
    rows = coded.where(F.col("cause_text").isNotNull() & F.col("chapter_code").isNotNull())
    exploded = rows.select("chapter_code", F.explode(terms(F.col("cause_text"))).alias("term"))
    return exploded.groupBy("chapter_code", "term").agg(F.count(F.lit(1)).alias("n_records"))


def chapter_classifier_pipeline(smoothing: float = 1.0):
    """Bag-of-terms multinomial naive Bayes over normalized text (Spark ML).

    Stages: terms as an array column -> term counts (hashed, no vocabulary
    pass) -> naive Bayes. The chapter label is indexed to a number and mapped
    back on prediction.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, StringIndexer

    indexer = StringIndexer(inputCol="chapter_code", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 18)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb])


# Connectives after which a certifier names further conditions; the condition
# written first decides the underlying cause far more often than later ones.
CLAUSE_BREAK = r"[;,.]|\bdue to\b|\bsecondary to\b|\bfollowing\b|\bwith\b|\bafter\b"


def classifier_features(text: Column) -> Column:
    """Terms of the whole text, plus the first clause's terms marked ``first:``."""
    norm = normalize_text(text)
    spaced = F.regexp_replace(norm, r"[^\p{L};,.]+", " ")
    first_clause = F.split(spaced, CLAUSE_BREAK, 2)[0]
    first_terms = F.regexp_extract_all(first_clause, F.lit(LETTER_RUN), 0)
    all_terms = F.array_distinct(F.regexp_extract_all(norm, F.lit(LETTER_RUN), 0))
    marked = F.transform(F.array_distinct(first_terms), lambda t: F.concat(F.lit("first:"), t))
    return F.concat(all_terms, marked)


def with_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("terms", classifier_features(F.col("cause_text")))


def predicted_chapters(model, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline and map the predicted index back to a chapter code."""
    from pyspark.ml import PipelineModel

    labels = model.stages[0].labels
    mapping = F.array(*[F.lit(v) for v in labels])
    scorer = PipelineModel(model.stages[1:])
    scored = scorer.transform(with_terms(df))
    return scored.withColumn("predicted_chapter", mapping[F.col("prediction").cast("int")])


def holdout_report(held: DataFrame, chapters: DataFrame) -> DataFrame:
    """Recall and precision of each of ``chapters``.

    ``held`` has one row per held-out record with its ``chapter_code`` and
    ``predicted_chapter``. A ratio without records to divide by is null.
    """
    pairs = held.groupBy("chapter_code", "predicted_chapter").agg(F.count("*").alias("n"))
    correct = F.when(F.col("chapter_code") == F.col("predicted_chapter"), F.col("n")).otherwise(0)
    side = lambda code, own, predicted, hits: F.struct(
        F.col(code).alias("code"), own.alias("own"), predicted.alias("predicted"), hits.alias("hits")
    )
    none = F.lit(0).cast("bigint")
    sides = F.array(side("chapter_code", F.col("n"), none, correct), side("predicted_chapter", none, F.col("n"), none))
    counts = pairs.select(F.explode(sides).alias("side")).select("side.*")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (
        chapters.select(F.col("chapter_code").alias("code"))
        .join(counts, "code", "left")
        .groupBy(F.col("code").alias("chapter_code"))
        .agg(total("own").alias("n_heldout"), total("predicted").alias("n_predicted"), total("hits").alias("n_correct"))
        .withColumns({"recall": safe_ratio("n_correct", "n_heldout"), "precision": safe_ratio("n_correct", "n_predicted")})
    )
