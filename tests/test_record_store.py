"""Merging batches of filings into the stored death records equals a rebuild."""

from __future__ import annotations

import tempfile

from ratekit.plans.record_store import RECORD_SCHEMA, merge_filings, read_current_records
from ratekit.plans.records import current_records


def _filings(spark, *versions):
    # Made-up filings: (record_id, version), the cause text naming the version.
    return spark.createDataFrame([(i, v, *[None] * 8, f"text {v}") for i, v in versions], RECORD_SCHEMA)


def _versions(df):
    return sorted((r.record_id or 0, r.version, r.cause_text) for r in df.collect())


def test_batches_in_any_order_equal_a_rebuild(spark):
    store = tempfile.mkdtemp(prefix="records-") + "/store"
    batches = [[(1, 1), (2, 3), (None, 1)], [(2, 2), (1, 2), (1, 2), (3, 1)], [(3, 1), (None, 1)], []]
    seen = []
    for batch in batches:
        seen += batch
        merge_filings(_filings(spark, *batch), store)
        assert _versions(read_current_records(spark, store)) == _versions(current_records(_filings(spark, *seen)))
    # Only versions above the stored ones were added: a late or repeated message adds no row.
    assert spark.read.parquet(store).count() == 5
