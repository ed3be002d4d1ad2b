"""Join helpers: size-checked broadcasts and null-safe key joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.expressions import null_safe_condition


def fits_in(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    For the small side of an equi-join. A larger table comes back without
    the hint, so Spark shuffles both sides on the key (and adaptive execution
    may still broadcast it if its measured size turns out small).
    """
    return F.broadcast(df) if fits_in(df, max_rows) else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with nulls matching nulls; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer"):
        joined = joined.select(
            *[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not c.startswith("_r_")],
        )
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])



def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column that both tables have; nulls match nulls."""
    return null_safe_join(left, right, [c for c in left.columns if c in right.columns], "left")


__all__ = ["broadcast_if_small", "fits_in", "natural_left_join", "null_safe_join", "null_safe_condition"]
