"""The rows before and after each row in sorted order, without one task for all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.storage import stored



def with_neighbours(df: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``previous`` and ``next``, structs of ``columns`` of the neighbours in ``order``.

    Of rows that are equal in ``order`` one is kept. Nulls sort first. The order is a circle: the last row's next is the first row.
    Rows are dealt into ranges and stored with their range. A window runs within
    each range; rows at its ends look up the ends of the ranges beside it, in a
    table with one row per range.
    """
    # Equal rows fall into one range, so dropping repeats needs no shuffle of its own.
    ranged = stored(df.repartitionByRange(*order).dropDuplicates(order).withColumn("range_no", F.spark_partition_id()), "ranges")
    own = F.struct(*columns)
    in_range = Window.partitionBy("range_no").orderBy(*order)
    ends = ranged.withColumns(
        {"next": F.lead(own).over(in_range), "previous": F.lag(own).over(in_range), "own": own}
    )
    borders = ends.groupBy("range_no").agg(
        F.first(F.when(F.col("previous").isNull(), F.col("own")), ignorenulls=True).alias("first"),
        F.first(F.when(F.col("next").isNull(), F.col("own")), ignorenulls=True).alias("last"),
    )
    circle = Window.partitionBy().orderBy("range_no")
    whole = circle.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    beside = borders.select(
        "range_no",
        F.coalesce(F.lead("first").over(circle), F.first("first").over(whole)).alias("after"),
        F.coalesce(F.lag("last").over(circle), F.last("last").over(whole)).alias("before"),
    )
    return ends.join(beside, "range_no").select(
        *df.columns, F.coalesce("previous", "before").alias("previous"), F.coalesce("next", "after").alias("next")
    )
