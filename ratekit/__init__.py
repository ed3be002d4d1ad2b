"""ratekit: stratified rate and disparity analysis on Spark.

The library turns statistics-office count exports and individual death
records into tidy counts, crude and age-specific rates, population
structure, cause composition and relative risks against a baseline group.
Every function takes and returns Spark DataFrames, so the same code runs on
a laptop and on a cluster.

Layout:

* ``functions`` - column expressions (null-guarded sums, safe ratios, labels).
* ``sources``   - readers for the landing tables and tab-separated exports.
* ``operators`` - reusable DataFrame operators (baseline ratios, dense
  cross-tabs, pivots, nesting, grouped writes).
* ``plans``     - the analyses themselves, composed from the operators.
* ``streaming`` - Structured Streaming jobs over death-record filings.
* ``jobs``      - runnable jobs taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
