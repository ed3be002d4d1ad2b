"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms. Besides a weight per term the machine learns a
short vector per term, and the products of these vectors weigh pairs of terms: an
insult beside the mention of a group can count for more than both alone.

Only terms whose frequency differs between toxic and other texts enter the machine.
They are chosen by a chi-squared test that allows for the number of terms tested, so
names and rare words don't become signs of toxicity by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector, UnivariateFeatureSelectorModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.operators.storage import stored


BUCKETS = 1 << 16
# Labelled rows to learn from; of more, about this many are drawn by a hash of their id.
TRAINING_ROWS = 200_000
# Chance that any of the tested terms is chosen although it says nothing.
ERROR_RATE = 0.01
FACTORS = 4
STEPS = 50
STEP_SIZE = 0.1
REGULARIZATION = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The share of toxic texts, and the fitted steps unless no term tells them apart."""

    base_rate: float
    selector: UnivariateFeatureSelectorModel | None = None
    machine: FMClassificationModel | None = None


def sample_labels(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` rows of ``labels`` (doc_id and more) at most, the same in every run.

    What is left can be broadcast to the texts, which then stay where they are.
    """
    share = rows / max(labels.count(), rows)
    return labels if share == 1 else labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))


def hashed_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``terms``: which of BUCKETS hashed terms (runs of letters, case ignored) a text has."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+)"), 1))
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_words", outputCol="terms")
    return hashing.transform(docs.withColumn("_words", words)).drop("_words")


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on all rows of ``labelled`` (text, toxic) whose label is not null.

    Without such rows the model calls nothing toxic. With labels of one kind only,
    or no term that tells them apart, every text gets the share of toxic ones.
    """
    rows = labelled.where("toxic IS NOT NULL").select("text", (F.col("toxic") != 0).cast("double").alias("label"))
    rows = stored(hashed_terms(rows).select("terms", "label"), "labelled-terms")
    rate = rows.agg(F.avg("label")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return ToxicityModel(rate)
    selector = UnivariateFeatureSelector(featuresCol="terms", labelCol="label", outputCol="features", selectionMode="fwe")
    chosen = selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(ERROR_RATE).fit(rows)
    if not chosen.selectedFeatures:
        return ToxicityModel(rate)
    machine = FMClassifier(factorSize=FACTORS, maxIter=STEPS, stepSize=STEP_SIZE, regParam=REGULARIZATION, seed=1)
    return ToxicityModel(rate, chosen, machine.fit(stored(chosen.transform(rows).select("features", "label"), "chosen-terms")))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to ``docs`` (text and any other columns).

    Null and empty texts have no terms and get the score of such a text. Repeated
    rows get equal scores. A column ``score`` of ``docs`` is replaced. An empty table
    gives an empty result.
    """
    if model.machine is None:
        return docs.drop("score").withColumn("score", F.lit(float(model.base_rate)))
    rows = hashed_terms(docs.select(F.struct(*docs.columns).alias("row"), "text")).select("row", "terms")
    scored = model.machine.transform(model.selector.transform(rows))
    return scored.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "score"), vector_to_array("probability")[1].alias("score"))
