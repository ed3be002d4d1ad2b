"""Reader for tab-separated count exports with a header and footer lines.

Columns are matched by the names in each file's header, so files may order them
differently. Every column is read as nullable text; nothing is inferred. Values are
trimmed, and an empty value or ``NA`` becomes null. Footer lines hold only a notes
field and are padded with nulls.

Line numbers come from the scan itself: within one Spark partition the
text reader returns a file split's lines in order and
``monotonically_increasing_id`` numbers them consecutively, so a line's
position inside its split is its id minus the split's first id. Adding the
line counts of the file's earlier splits (a small per-split aggregate) gives
the line's position in the file. Large files are thus split across tasks
like any other input. The tables with one row per split and per file are broadcast
behind a check of their size, so lines stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.operators.joins import broadcast_if_small
from ratekit.session import checkpoint_root
from ratekit.sources.tables import EXPORT_TEXT_COLUMNS

NULL_TOKENS = ("", "NA")
# File splits, and file headers, that are broadcast; more are joined by a shuffle.
MAX_BROADCAST_SPLITS = 200_000


def cleaned_fields(fields: Column, places: Column) -> Column:
    """The fields at ``places`` (from 1), trimmed of white space; empty text and ``NA`` become null."""
    # Fields are handed to the lambda as a value. Named inside it, they would be split anew for each place.
    trimmed = lambda line: F.transform(places, lambda place: F.btrim(F.get(line, place - 1), F.lit(" \t\n\x0b\f\r")))
    taken = F.get(F.transform(F.array(fields), trimmed), F.lit(0))
    return F.transform(taken, lambda c: F.when(~c.isin(*NULL_TOKENS), c))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every text line with its file, 0-based position in the file, and text."""
    checkpoint_root(spark)
    raw = spark.read.text(path).select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n_lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0))).drop("n_lines")
    joined = raw.join(broadcast_if_small(blocks.checkpoint(), MAX_BROADCAST_SPLITS), ["file_path", "block_start"])
    position = F.col("offset") + F.col("row_id") - F.col("first_id")
    return joined.withColumn("position", position.cast("bigint")).drop("row_id", "first_id", "offset", "block_start")


def split_fields(line: Column, width: int, quote: str | None) -> Column:
    """A line's fields as an array; with ``quote``, fields in quotes may hold tabs and doubled quotes."""
    if quote is None:
        return F.split(line, "\t", -1)
    names = [f"c{i}" for i in range(width)]
    options = {"sep": "\t", "quote": quote, "escape": quote, "maxCharsPerColumn": "-1"}
    parsed = F.from_csv(line, ", ".join(f"{n} STRING" for n in names), options)
    # Taken out in a lambda, as Spark would parse the line anew for each field taken directly.
    quoted = F.get(F.transform(F.array(parsed), lambda row: F.array(*(row[n] for n in names))), F.lit(0))
    return F.when(F.contains(line, F.lit(quote)), quoted).otherwise(F.split(line, "\t", -1))


def read_export_tsv(spark: SparkSession, path: str, columns=EXPORT_TEXT_COLUMNS, quote: str | None = None) -> DataFrame:
    """Rows of every export file under ``path``: file, line number and text columns.

    ``line_no`` is the 1-based position after the header. A column that a file's
    header doesn't name is null there. With a ``quote`` character, enclosing quotes are
    removed. Partition columns discovered in the folder layout are kept.
    """
    lines = numbered_lines(spark, path)
    headers = lines.where("position = 0").select("file_path", F.col("value").alias("header")).checkpoint()
    width = headers.agg(F.max(F.size(F.split("header", "\t", -1)))).first()[0] or 1
    names = F.transform(split_fields(F.col("header"), width, quote), F.trim)
    places = headers.select("file_path", F.array(*(F.array_position(names, c).cast("int") for c in columns)).alias("places"))
    extra = [c for c in lines.columns if c not in ("value", "file_path", "position")]
    data = (
        lines.where("position > 0")
        .join(broadcast_if_small(places, MAX_BROADCAST_SPLITS), "file_path")
        .withColumn("fields", split_fields(F.col("value"), width, quote))
    )
    # Cleaned as one array: an expression per column makes code too long for the JVM to compile.
    data = data.withColumn("cleaned", cleaned_fields(F.col("fields"), F.col("places")))
    return data.select(
        *extra,
        "file_path",
        F.col("position").alias("line_no"),
        *(F.get("cleaned", F.lit(i)).alias(name) for i, name in enumerate(columns)),
    )
