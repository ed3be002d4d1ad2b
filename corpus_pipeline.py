"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` with ``docs`` as its predecessor
left them and returns a DataFrame, which is stored before the next stage reads
it. All stages but the last return the columns of ``docs``; columns beyond
doc_id, text, lang, source and n_chars pass through. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm import languages, lines, mixing, near_duplicates, packing
from ratekit.llm.jobs import word_count
from ratekit.operators.storage import stored
from ratekit.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: those without letters.

    The model learns from the rows of ``docs`` that carry a language. If none
    does, nothing can be judged and all documents stay.
    """
    model = languages.train(docs)
    if not model.languages:
        return docs
    return docs.where(languages.predict(docs, model)["lang"] != languages.UNDETERMINED)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; drop documents left without a word."""
    row = F.struct(*docs.columns)
    cut = lines.drop_repeated_blocks(docs.select(row.alias("row"), "doc_id", "text"))
    emptied = (F.col("n_deleted") > 0) & (word_count("text") == 0)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    original = lambda c: F.col("row").getField(c)
    return cut.where(~emptied).select(
        *(
            F.when(F.col("n_deleted") > 0, changed[c]).otherwise(original(c)).alias(c) if c in changed else original(c).alias(c)
            for c in docs.columns
        )
    )


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its share of words.

    Copies are chosen on ids, sources and sizes alone. The documents themselves are
    joined once, by the number that each row gets when it is stored.
    """
    numbered = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered = stored(numbered, "numbered-documents")
    sizes = numbered.select("doc.doc_id", "doc.source", word_count("doc.text").alias("size"), "row")
    taken = mixing.mix(stored(sizes, "document-sizes")).where("copies > 0").select("row", F.col("copies").cast("int").alias("copies"))
    repeated = numbered.join(taken, "row").select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc"))
    return repeated.select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mixture and give every piece its sequence and offset."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("repeated passages", delete_repeated_passages),
    ("near duplicates", keep_one_near_duplicate),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
