"""Reference SQL (DuckDB dialect) for the landing-table jobs."""

from ratekit.jobs.analyses_sql import CURRENT_LINES_CTE
from ratekit.jobs.areas_sql import AREA_TIDY_CTE
from ratekit.sources.tables import EXPORT_DATA_COLUMNS, LABEL_CODE_PAIRS

DATA_LINE = "coalesce(trim(notes) IN ('', 'NA'), true)"

DISTINCT_DATA_LINES_CTE = f"""
lines AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM mortality_export WHERE {DATA_LINE}
)"""

EXPORT_FOOTER_NOTES_SQL = f"""
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, notes, exported_at
FROM mortality_export WHERE NOT {DATA_LINE}
"""

STRIP_EXPORT_FOOTER_SQL = (
    "WITH "
    + DISTINCT_DATA_LINES_CTE
    + f"""
SELECT source_file, line_no, {", ".join(EXPORT_DATA_COLUMNS)}, exported_at FROM lines
"""
)

# Every column of the landing table in table order, with its type name.
PROFILED_COLUMNS = (
    [("source_file", "string"), ("line_no", "bigint"), ("notes", "string")]
    + [(c, "string") for c in EXPORT_DATA_COLUMNS]
    + [("exported_at", "timestamp")]
)


def _profile_part(ordinal: int, name: str, kind: str) -> str:
    if kind == "timestamp":
        lo = f"strftime(timezone('UTC', min({name})), '%Y-%m-%d %H:%M:%S')"
        hi = f"strftime(timezone('UTC', max({name})), '%Y-%m-%d %H:%M:%S')"
    else:
        lo = f"CAST(min({name}) AS VARCHAR)"
        hi = f"CAST(max({name}) AS VARCHAR)"
    return (
        f"SELECT '{name}' AS column_name, CAST({ordinal} AS INTEGER) AS ordinal, '{kind}' AS data_type, "
        f"count(*)::BIGINT AS n_rows, (count(*) - count({name}))::BIGINT AS n_null, "
        f"count(DISTINCT {name})::BIGINT AS n_distinct, {lo} AS min_value, {hi} AS max_value "
        f"FROM mortality_export"
    )


EXPORT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_part(i + 1, name, kind) for i, (name, kind) in enumerate(PROFILED_COLUMNS)
)

EXPORT_FILE_TAIL_SQL = (
    "WITH "
    + DISTINCT_DATA_LINES_CTE
    + """,
r AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no DESC) AS from_end FROM lines)
SELECT source_file, line_no, CAST(from_end AS INTEGER) AS from_end, deaths, population,
       icd_chapter_code, single_year_ages_code
FROM r WHERE from_end <= 6
"""
)

_LABEL_NULL = " OR ".join(f"nullif(trim(l.{c}), '') IS NULL" for pair in LABEL_CODE_PAIRS for c in pair)

EXPORT_ROW_VALIDATION_SQL = (
    "WITH "
    + DISTINCT_DATA_LINES_CTE
    + f""",
checked AS (
    SELECT l.source_file, l.line_no,
        (CASE WHEN NOT coalesce(regexp_full_match(trim(l.single_year_ages_code), '(0|[1-9][0-9]?|100)')
                                OR trim(l.single_year_ages_code) = 'NS', false) THEN ['age'] ELSE [] END)
        || (CASE WHEN a.area_code IS NULL THEN ['area'] ELSE [] END)
        || (CASE WHEN c.chapter_code IS NULL THEN ['chapter'] ELSE [] END)
        || (CASE WHEN NOT coalesce(regexp_full_match(trim(l.deaths), '[0-9]+'), false) THEN ['deaths'] ELSE [] END)
        || (CASE WHEN {_LABEL_NULL} THEN ['label'] ELSE [] END)
        || (CASE WHEN NOT coalesce(regexp_full_match(trim(l.population), '[0-9]+')
                                OR trim(l.population) = 'Not Applicable', false) THEN ['population'] ELSE [] END)
        AS problems
    FROM lines l
    LEFT JOIN (SELECT DISTINCT area_code FROM areas) a ON trim(l.area_code) = a.area_code
    LEFT JOIN cause_chapters c ON trim(l.icd_chapter_code) = c.chapter_code
)
SELECT source_file, line_no, problems FROM checked WHERE len(problems) > 0
"""
)

VALIDATED_EXPORT_SLICES_SQL = (
    "WITH rejected AS ("
    + EXPORT_ROW_VALIDATION_SQL
    + f"""),
passing AS (
    SELECT DISTINCT source_file, line_no, exported_at, {", ".join(EXPORT_DATA_COLUMNS)}
    FROM mortality_export m
    WHERE coalesce(trim(notes) IN ('', 'NA'), true)
      AND NOT EXISTS (SELECT 1 FROM rejected r WHERE r.source_file = m.source_file AND r.line_no = m.line_no)
),
ranked AS (
    SELECT *, first_value(source_file) OVER (
        PARTITION BY area_code, year_code ORDER BY exported_at DESC, source_file DESC) AS current_file
    FROM passing
)
SELECT * EXCLUDE (current_file) FROM ranked WHERE source_file = current_file
"""
)

REPEATED_LINE_AUDIT_SQL = """
WITH pl AS (
    SELECT source_file, line_no, count(*) AS copies, max(exported_at) AS e
    FROM mortality_export GROUP BY source_file, line_no
)
SELECT source_file, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_lines,
       (sum(copies) - count(*))::BIGINT AS n_extra, min(copies) >= 2 AS fully_repeated,
       max(e) AS exported_at
FROM pl GROUP BY source_file
"""

CURRENT_EXPORT_SLICES_SQL = (
    "WITH "
    + CURRENT_LINES_CTE
    + f"""
SELECT source_file, line_no, exported_at, {", ".join(EXPORT_DATA_COLUMNS)} FROM current_lines
"""
)

EXPORT_SLICE_AUDIT_SQL = (
    "WITH "
    + DISTINCT_DATA_LINES_CTE
    + """,
pf AS (
    SELECT area_code, year_code, source_file, count(*) AS n_lines, max(exported_at) AS e
    FROM lines GROUP BY area_code, year_code, source_file
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY area_code, year_code ORDER BY e DESC, source_file DESC) AS rn,
           count(*) OVER (PARTITION BY area_code, year_code) AS n_files,
           sum(n_lines) OVER (PARTITION BY area_code, year_code) AS all_lines
    FROM pf
),
ps AS (
    SELECT area_code, year_code, n_files, source_file AS current_file, e AS current_exported_at,
           n_lines AS n_current_lines, all_lines - n_lines AS n_superseded_lines
    FROM ranked WHERE rn = 1
),
grid AS (
    SELECT a.area_code, y.year_code
    FROM (SELECT DISTINCT area_code FROM areas) a,
         (SELECT DISTINCT year_code FROM lines WHERE year_code IS NOT NULL) y
)
SELECT coalesce(g.area_code, p.area_code) AS area_code, coalesce(g.year_code, p.year_code) AS year_code,
       coalesce(p.n_files, 0)::BIGINT AS n_files, p.current_file, p.current_exported_at,
       coalesce(p.n_current_lines, 0)::BIGINT AS n_current_lines,
       coalesce(p.n_superseded_lines, 0)::BIGINT AS n_superseded_lines
FROM grid g FULL OUTER JOIN ps p
  ON g.area_code IS NOT DISTINCT FROM p.area_code AND g.year_code IS NOT DISTINCT FROM p.year_code
"""
)

CODE_LOOKUPS_CTE = f"""
all_data AS (SELECT * FROM mortality_export WHERE {DATA_LINE}),
lookups AS (
""" + "\n    UNION\n".join(
    f"    SELECT '{lab}' AS pair, nullif(trim({lab}), '') AS label, nullif(trim({code}), '') AS code FROM all_data"
    for lab, code in LABEL_CODE_PAIRS
) + "\n)"

CODE_LOOKUPS_SQL = "WITH " + CODE_LOOKUPS_CTE + """
SELECT pair, label, code FROM lookups
"""

CODE_PAIR_CHECK_SQL = "WITH " + CODE_LOOKUPS_CTE + """,
counts AS (
    SELECT pair,
           (count(DISTINCT label) + CASE WHEN count(*) FILTER (WHERE label IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT
               AS n_labels,
           (count(DISTINCT code) + CASE WHEN count(*) FILTER (WHERE code IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT
               AS n_codes,
           count(*)::BIGINT AS n_pairs
    FROM lookups GROUP BY pair
)
SELECT pair, n_labels, n_codes, n_pairs, n_labels = n_codes AND n_codes = n_pairs AS one_to_one FROM counts
"""

_CROSSTAB_PAIRS = [
    ("hispanic_origin", "hispanic_origin_code"),
    ("race", "race_code"),
    ("gender", "gender_code"),
    ("icd_chapter", "icd_chapter_code"),
]

LABEL_CODE_CROSSTAB_SQL = (
    "WITH "
    + DISTINCT_DATA_LINES_CTE
    + """,
long AS (
"""
    + "\n    UNION ALL\n".join(
        f"    SELECT '{lab}' AS pair, nullif(trim({lab}), '') AS label, nullif(trim({code}), '') AS code FROM lines"
        for lab, code in _CROSSTAB_PAIRS
    )
    + """
),
labels AS (SELECT DISTINCT pair, label FROM long WHERE label IS NOT NULL),
codes AS (SELECT DISTINCT pair, code FROM long WHERE code IS NOT NULL),
observed AS (
    SELECT pair, label, code, count(*) AS n FROM long
    WHERE label IS NOT NULL AND code IS NOT NULL GROUP BY pair, label, code
)
SELECT l.pair, l.label, c.code, coalesce(o.n, 0)::BIGINT AS n
FROM labels l JOIN codes c ON l.pair = c.pair
LEFT JOIN observed o ON o.pair = l.pair AND o.label = l.label AND o.code = c.code
"""
)

_CELL = ("hispanic_origin_code", "race_code", "gender_code", "single_year_ages_code", "icd_chapter_code")
_NUMBER = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim({c}) AS DOUBLE) END"

EXPORT_REVISION_CHANGES_SQL = (
    "WITH "
    + DISTINCT_DATA_LINES_CTE
    + f""",
files AS (
    SELECT area_code, year_code, source_file,
           row_number() OVER (PARTITION BY area_code, year_code ORDER BY max(exported_at) DESC, source_file DESC) AS place,
           count(*) OVER (PARTITION BY area_code, year_code) AS n_files
    FROM lines GROUP BY area_code, year_code, source_file
),
cells AS (
    SELECT l.area_code, l.year_code, {", ".join(f"nullif(trim(l.{c}), '') AS {c}" for c in _CELL)}, f.place,
           {_NUMBER.format(c="l.deaths")} AS d, {_NUMBER.format(c="l.population")} AS p
    FROM lines l JOIN files f ON l.area_code IS NOT DISTINCT FROM f.area_code
     AND l.year_code IS NOT DISTINCT FROM f.year_code AND l.source_file = f.source_file
    WHERE f.place <= 2 AND f.n_files >= 2
),
sums AS (
    SELECT * EXCLUDE (place, d, p), count(*) FILTER (place = 2) AS n_old, count(*) FILTER (place = 1) AS n_new,
           CASE WHEN count(d) FILTER (place = 2) = n_old THEN sum(d) FILTER (place = 2) END AS old_deaths,
           CASE WHEN count(d) FILTER (place = 1) = n_new THEN sum(d) FILTER (place = 1) END AS new_deaths,
           max(p) FILTER (place = 2) AS old_population, max(p) FILTER (place = 1) AS new_population
    FROM cells GROUP BY ALL
)
SELECT area_code, year_code, {", ".join(_CELL)},
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_deaths, new_deaths, old_population, new_population
FROM sums
WHERE n_old = 0 OR n_new = 0 OR old_deaths IS DISTINCT FROM new_deaths OR old_population IS DISTINCT FROM new_population
"""
)

PUBLISHABLE_CAUSE_COUNTS_SQL = (
    "WITH "
    + AREA_TIDY_CTE
    + """,
c AS (SELECT area_code, year, ethnicity, gender, icd_code, sum(deaths) AS d
      FROM area_tidy WHERE deaths IS NOT NULL GROUP BY ALL),
b AS (SELECT *, d > 0 AND d < 10 AS small, sum(d) OVER w AS total, sum(CASE WHEN d < 10 THEN d ELSE 0 END) OVER w AS small_sum,
             row_number() OVER (PARTITION BY area_code, year, ethnicity, gender, d >= 10 ORDER BY d, icd_code NULLS LAST) AS place
      FROM c WINDOW w AS (PARTITION BY area_code, year, ethnicity, gender)),
h AS (SELECT *, CASE WHEN small THEN 'small'
                     WHEN small_sum > 0 AND small_sum < 10 AND d >= 10 AND place = 1 THEN 'complement' END AS withheld FROM b)
SELECT area_code, year, ethnicity, gender, icd_code, CASE WHEN withheld IS NULL THEN d END AS deaths, withheld,
       CASE WHEN NOT (total > 0 AND total < 10) THEN total END AS total_deaths
FROM h
"""
)
