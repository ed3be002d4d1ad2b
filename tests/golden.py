"""A hand-checkable 14-line export with two footer lines, as a landing table.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

NH = "Not Hispanic or Latino"
H = "Hispanic or Latino"
BLACK = "Black or African American"

# origin, race, gender, age, cause, deaths, population
GOLDEN_ROWS = [
    (NH, "White", "Female", 20, "C1", 10, "100000"),
    (NH, "White", "Female", 20, "V01-Y89", 30, "100000"),
    (NH, "White", "Female", 60, "C1", 200, "50000"),
    (NH, "White", "Female", 60, "V01-Y89", 20, "50000"),
    (NH, BLACK, "Female", 20, "C1", 4, "20000"),
    (NH, BLACK, "Female", 20, "V01-Y89", 12, "20000"),
    (NH, BLACK, "Female", 60, "C1", 160, "5000"),
    (NH, BLACK, "Female", 60, "C2", 39, "5000"),
    (NH, BLACK, "Female", 60, "V01-Y89", 1, "5000"),
    (H, "White", "Male", 20, "C1", 3, "30000"),
    (H, "White", "Male", 20, "V01-Y89", 18, "30000"),
    (H, BLACK, "Male", 20, "V01-Y89", 6, "10000"),
    (NH, "Race C", "Male", 20, "C1", 2, "4000"),
    ("Not Stated", "White", "Male", 20, "V01-Y89", 5, "Not Applicable"),
]

CODES = {NH: "H2", H: "H1", "Not Stated": "H9", "White": "R1", BLACK: "R2", "Race C": "R3", "Female": "F", "Male": "M"}
CAUSE_NAMES = {"C1": "Cause one", "C2": "Cause two", "V01-Y89": "External causes of death"}


def golden_landing() -> pd.DataFrame:
    exported = dt.datetime(2024, 2, 1, 12, 0, 0)
    rows = []
    for i, (origin, race, gender, age, cause, deaths, pop) in enumerate(GOLDEN_ROWS, start=1):
        rows.append(
            dict(
                source_file="exports/golden.txt", line_no=i, notes=None, year="2020", year_code="2020",
                area="Golden County, S01", area_code="A1", hispanic_origin=origin,
                hispanic_origin_code=CODES[origin], race=race, race_code=CODES[race], gender=gender,
                gender_code=CODES[gender], single_year_ages=f"{age} years", single_year_ages_code=str(age),
                icd_chapter=CAUSE_NAMES[cause], icd_chapter_code=cause, deaths=str(deaths), population=pop,
                exported_at=exported,
            )
        )
    n = len(rows)
    for j, note in enumerate(["---", "Dataset: invented"], start=1):
        empty = {k: None for k in rows[0]}
        empty.update(source_file="exports/golden.txt", line_no=n + j, notes=note, exported_at=exported)
        rows.append(empty)
    df = pd.DataFrame(rows)
    df["line_no"] = df["line_no"].astype("int64")
    df["exported_at"] = pd.to_datetime(df["exported_at"]).dt.tz_localize("UTC")
    return df


def write_golden_tables(folder: str) -> str:
    """Write the golden landing table (and a one-row areas table) as Parquet."""
    os.makedirs(folder, exist_ok=True)
    golden_landing().to_parquet(
        os.path.join(folder, "mortality_export.parquet"), index=False, coerce_timestamps="us",
        allow_truncated_timestamps=True,
    )
    pd.DataFrame(
        [dict(area_code="A1", area_name="Golden County", state_code="S01", state_name="Goldland",
              urban_class="medium metro", land_km2=100.0)]
    ).to_parquet(os.path.join(folder, "areas.parquet"), index=False)
    return folder
