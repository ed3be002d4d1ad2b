"""Per-group outputs: one folder per group, nested series, grouped functions.

These operators work on aggregated tables (one row per stratum and cause),
whose groups are bounded by the number of strata, never on raw input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratekit.session import ship_library_code

ship_library_code()

GROUP_FOLDER_COLUMN = "group_key"


def write_by_group(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write one folder per value of ``key`` and read everything back.

    The folder name only lays out the files; the key itself is stored as data
    inside them, so any text (slashes, colons, commas) reads back unchanged.
    Output is replaced as a whole, so a rerun yields the same folders.
    """
    schema = df.schema
    (
        df.withColumn(GROUP_FOLDER_COLUMN, F.col(key))
        .repartition(GROUP_FOLDER_COLUMN)
        .write.mode("overwrite")
        .partitionBy(GROUP_FOLDER_COLUMN)
        .parquet(path)
    )
    read_schema = StructType([*schema.fields]).add(GROUP_FOLDER_COLUMN, "string")
    back = df.sparkSession.read.schema(read_schema).parquet(path)
    return back.select(*schema.names)


def nest_groups(df: DataFrame, keys: Sequence[str], fields: Sequence[str], out: str) -> DataFrame:
    """One row per ``keys`` holding its rows as a sorted array of structs.

    Elements are sorted by ``fields`` in order, ascending with nulls last.
    """
    sort_parts = []
    for f in fields:
        sort_parts += [F.col(f).isNull().alias(f"_null_{f}"), F.col(f).alias(f)]
    collected = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*sort_parts))).alias("_items"))

    def element(x):
        return F.struct(*[x[f].alias(f) for f in fields])

    return collected.select(*keys, F.transform("_items", element).alias(out))


def apply_by_group(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Run a caller's pandas function on each group's rows (Arrow batches)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)
