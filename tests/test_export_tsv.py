"""The TSV reader: declared text schema, null tokens, padding and line numbers."""

from __future__ import annotations

import os
import tempfile

from ratekit.sources.export_tsv import read_export_tsv
from ratekit.sources.tables import EXPORT_TEXT_COLUMNS


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\t".join(EXPORT_TEXT_COLUMNS) + "\n")
        for line in lines:
            fh.write(line + "\n")


def test_fields_nulls_and_footer_padding(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    # Invented export lines, written for this test.
    row = ["", "2020", "2020", "Area X, S1", "A1", "Hispanic or Latino", "H1", "White", "R1",
           "Female", "F", "20 years", "20", "Cause", "C1", " 12 ", "NA"]
    quoted_empty = list(row)
    quoted_empty[0] = "NA"
    _write(folder, "a.txt", ["\t".join(row), "\t".join(quoted_empty), "---", "Dataset: invented"])
    rows = {r.line_no: r for r in read_export_tsv(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].notes is None and rows[1].deaths == "12" and rows[1].population is None
    assert rows[2].notes is None and rows[2].year == "2020"
    assert rows[3].notes == "---" and rows[3].year is None and rows[3].population is None
    assert rows[4].notes == "Dataset: invented"
    assert dict(read_export_tsv(spark, folder).dtypes)["deaths"] == "string"


def test_line_numbers_across_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="tsv-split-")
    lines = ["\t".join(["", "2020", "2020", "A", "A1", "H", "H1", "W", "R1", "F", "F", "1", "1", "C", "C1",
                        str(i), "100"]) for i in range(1, 3001)]
    _write(folder, "big.txt", lines)
    _write(folder, "small.txt", lines[:5])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_export_tsv(spark, folder)
        got = [(os.path.basename(r.file_path), r.line_no, r.deaths) for r in df.collect()]
        assert df.rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((n, d) for f, n, d in got if f == "big.txt")
    assert big == [(i, str(i)) for i in range(1, 3001)]
    assert sorted(n for f, n, _d in got if f == "small.txt") == [1, 2, 3, 4, 5]


def test_columns_by_header_name_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="tsv-header-")
    # Invented export lines, written for this test.
    files = {
        "a.txt": ["notes\tyear\tarea", '\t2020\t"Tab\there, ""X"""', '"a ""quoted"" note"', "", "NA"],
        "b.txt": ['"area"\t"unknown"\t"year"\t"notes"', '"Y County"\t"1"\t" 2021 "\t"NA"', '""\t\t"2022"'],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    found = read_export_tsv(spark, folder, columns=("notes", "year", "area", "race"), quote='"').collect()
    rows = {(os.path.basename(r.file_path), r.line_no): (r.notes, r.year, r.area, r.race) for r in found}
    assert rows == {
        ("a.txt", 1): (None, "2020", 'Tab\there, "X"', None),
        ("a.txt", 2): ('a "quoted" note', None, None, None),
        ("a.txt", 3): (None, None, None, None),
        ("a.txt", 4): (None, None, None, None),
        ("b.txt", 1): (None, "2021", "Y County", None),
        ("b.txt", 2): (None, "2022", None, None),
    }


def test_lines_are_not_shuffled(spark):
    folder = tempfile.mkdtemp(prefix="tsv-plan-")
    _write(folder, "a.txt", ["note"])
    plan = read_export_tsv(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_fields_are_cleaned_in_one_expression(spark, tmp_path):
    made_up = "\t".join(EXPORT_TEXT_COLUMNS) + "\n" + "\t".join(["\x0b x "] * len(EXPORT_TEXT_COLUMNS)) + "\n"
    (tmp_path / "made_up.txt").write_text(made_up)
    rows = read_export_tsv(spark, str(tmp_path))
    assert [rows.first()[c] for c in EXPORT_TEXT_COLUMNS] == ["x"] * len(EXPORT_TEXT_COLUMNS)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count(",NA)") == 1


def test_each_line_is_split_once(spark, tmp_path):
    (tmp_path / "made_up.txt").write_text("\t".join(EXPORT_TEXT_COLUMNS) + '\n"made up"\n')
    rows = read_export_tsv(spark, str(tmp_path), quote='"')
    assert rows.first()["notes"] == "made up"
    lines_part = rows._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]
    assert lines_part.count("from_csv(") == 1
    # Splitting inside the lambda over places would repeat it for every place.
    assert "transform(array(CASE WHEN" in lines_part
