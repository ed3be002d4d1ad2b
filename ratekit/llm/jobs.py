"""The operators applied to whole tables: jobs taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.llm import fingerprints, languages, lines, mixing, packing, quality, secrets, toxicity, vector_codes
from ratekit.llm.main_text import extract_main_text
from ratekit.llm.near_duplicates import near_duplicate_groups
from ratekit.llm.neighbours import with_neighbours
from ratekit.operators.storage import stored
from ratekit.sources.tables import read_table

MIN_WORDS = 50


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    The third whose checksum of the id leaves 1 is held out of training.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.predict(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures, broken rules and the verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    repetitive = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return (
        quality.measure_text(docs)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive)
        .withColumn("failed_rules", quality.failed_rules())
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
            "failed_rules",
        )
    )


def word_count(text: str) -> Column:
    """Words of a text column, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(quality.WORD)), F.lit(0)).cast("bigint")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    return mixing.mix(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, packed into as few sequences as possible."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_blocks(docs).select("doc_id", "text", "n_deleted")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, named by its least doc_id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = stored(near_duplicate_groups(docs), "near-duplicate-groups")
    classes = groups.groupBy("group").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return groups.join(classes, "group").select("doc_id", "class_id", "class_size")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = [*secrets.KINDS, "random"]
    name = lambda s: F.element_at(F.array(*map(F.lit, kinds)), s["kind"] + 1)
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    in_order = lambda spans: F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    )
    count = lambda n: F.size(F.filter("known", lambda s: s["kind"] == n)).cast("bigint")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(text(in_order(F.col("known"))), 256).alias("base_sha256"),
        text(in_order(F.concat("known", "random"))).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, of an edited version, and their likeness.

    The edited version has the last quarter of the text replaced by the start of
    the next document. Documents follow each other by id, then by text; rows that
    repeat both are one document.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    no_id = F.lit(-(2**63))
    # Both joins below read these three columns by the same key, so the texts are shuffled once.
    texts = docs.select(F.coalesce("doc_id", no_id).alias("doc"), F.xxhash64("text").alias("version"), "text")
    known = fingerprints.lexicon(docs)
    terms = texts.select("doc", "version", F.length("text").alias("n_chars"), fingerprints.term_numbers("text").alias("terms"))
    prints = terms.select("doc", "version", "n_chars", fingerprints.fingerprint("terms", known).alias("fingerprint"))
    chain = with_neighbours(prints, ["doc", "version"], ["doc", "version", "fingerprint"])
    # Likeness to the next document is found here: a number is shuffled with the texts, not a second fingerprint.
    near_next = fingerprints.likeness("fingerprint", "next_print")
    chain = chain.withColumn("next_print", F.col("next.fingerprint")).withColumn("near_next", near_next)
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    wanted = chain.select(
        F.col("next.doc").alias("doc"), F.col("next.version").alias("version"),
        F.struct("doc", "version", quarter.alias("quarter"), "fingerprint", "near_next").alias("to"),
    )
    starts = (
        texts.join(wanted, ["doc", "version"])
        .select("to.*", F.substring("text", F.lit(1), F.col("to.quarter")).alias("start"))
        .dropDuplicates(["doc", "version"])
    )
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("quarter")), F.col("start"))
    return (
        texts.join(starts, ["doc", "version"])
        .select(
            F.nullif("doc", no_id).alias("doc_id"), F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"),
            "fingerprint", "near_next",
        )
        .withColumn("edited_terms", fingerprints.term_numbers("edited"))
        .withColumn("edited_fingerprint", fingerprints.fingerprint("edited_terms", known))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            "near_next",
        )
    )


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every whole embedding vector, with its error and that of its label."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    The fifth whose checksum of the id leaves 0 is held out of training.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & ~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs.join(F.broadcast(toxicity.sample_labels(labels)), "doc_id"))
    return toxicity.score(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
