"""Column expressions shared by every analysis.

Counts from statistics offices follow "missing is contagious" rules: a sum
or mean with one missing value is missing, and a ratio with a missing or
zero side is missing. Spark's aggregates skip nulls and ANSI division
raises on zero, so these helpers state the intended rule explicitly. All of
them are built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Trim surrounding spaces; empty text becomes null."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def to_number(c: ColumnOrName) -> Column:
    """Text to double: plain or exponent notation, anything else null.

    ``' 12 '`` gives 12, ``'1e3'`` 1000, ``'1,000'`` and ``'Not Applicable'`` null.
    Spellings that only a cast knows, such as ``'12d'`` and ``'NaN'``, are null too.
    """
    text = F.trim(col(c))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def to_int(c: ColumnOrName) -> Column:
    """Text to integer; text that is not an integer (such as ``'NS'``) is null."""
    return F.trim(col(c)).try_cast("int")


def age_band(age: ColumnOrName) -> Column:
    """Ten-year age band from 0 to 9; ages of 90 and over share the last one."""
    return F.least(F.floor(col(age) / 10), F.lit(9)).cast("int")


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: float | None = None) -> Column:
    """``scale * a / b``; null when either side is null or ``b`` is 0."""
    a = col(numerator).cast("double")
    b = col(denominator).cast("double")
    if scale is not None:
        a = F.lit(float(scale)) * a
    return F.when(b != F.lit(0.0), a / b)


def all_present(c: ColumnOrName) -> Column:
    """Aggregate: true when no row of the group has a null ``c``."""
    return F.count(col(c)) == F.count(F.lit(1))


def strict_sum(c: ColumnOrName) -> Column:
    """Aggregate sum that is null when any summed value is null."""
    return F.when(all_present(c), F.sum(col(c)))


def strict_avg(c: ColumnOrName) -> Column:
    """Aggregate mean that is null when any value is null."""
    return F.when(all_present(c), F.avg(col(c)))


def weighted_mean(x: ColumnOrName, w: ColumnOrName) -> Column:
    """Aggregate ``sum(x * w) / sum(w)``, null-propagating on both sums."""
    product = col(x).cast("double") * col(w).cast("double")
    return safe_ratio(strict_sum(product), strict_sum(w))


def geometric_mean_parts(x: ColumnOrName) -> tuple[Column, Column]:
    """Aggregates ``(log_mean, geometric_mean)`` over the non-null values.

    When any value is 0 the log mean is null and the geometric mean 0; with no
    non-null value both are null. Negative values have no logarithm and are
    treated as missing.
    """
    v = col(x).cast("double")
    has_zero = F.max(F.when(v == 0.0, F.lit(1)).otherwise(F.lit(0))) == 1
    log_mean = F.avg(F.when(v > 0.0, F.ln(v)))
    n_valid = F.count(F.when(v >= 0.0, v))
    log_rel = F.when(~has_zero & (n_valid > 0), log_mean)
    avg_rel = F.when(has_zero, F.lit(0.0)).when(n_valid > 0, F.exp(log_mean))
    return log_rel, avg_rel


def label(*parts: ColumnOrName, sep: str = "_") -> Column:
    """Join parts into one label, writing a null part as ``'NA'``."""
    return F.concat_ws(sep, *[F.coalesce(col(p).cast("string"), F.lit("NA")) for p in parts])


def all_equal(*values: ColumnOrName) -> Column:
    """True when every value is the same (nulls compare as equal)."""
    return F.size(F.array_distinct(F.array(*[col(v) for v in values]))) == 1


def null_safe_condition(left, right, keys: Iterable[str]) -> Column:
    """Join condition on ``keys`` where nulls match nulls."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond if cond is not None else F.lit(True)


def recode(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First matching rule wins; ``default`` when none matches."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))
