"""Reference SQL (DuckDB dialect) for the death-record jobs."""

CURRENT_CTE = """
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version DESC) AS rn FROM death_records
    ) WHERE rn = 1
),
cur_ch AS (
    SELECT cur.*, c.chapter_code, c.chapter_no
    FROM cur LEFT JOIN cause_chapters c
      ON substr(cur.underlying_code, 1, 3) BETWEEN c.first_code AND c.last_code
)"""

FIRST_FILING_CTE = """
first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version ASC) AS rn FROM death_records
    ) WHERE rn = 1
),
lagged AS (
    SELECT *, date_diff('day', died_on, CAST(timezone('UTC', filed_at) AS DATE)) AS lag_days,
           CAST(date_trunc('month', died_on) AS DATE) AS month
    FROM first
)"""

CURRENT_DEATH_RECORDS_SQL = "WITH " + CURRENT_CTE + """
SELECT record_id, version, died_on, filed_at, area_code, sex, hispanic_origin_code, race_code, age_years,
       underlying_code, cause_text
FROM cur
"""

RECORD_CAUSE_CHAPTERS_SQL = "WITH " + CURRENT_CTE + """
SELECT record_id, underlying_code, chapter_code, chapter_no FROM cur_ch
"""

EXPORT_GRAIN_CTE = CURRENT_CTE + """,
grain AS (
    SELECT CAST(year(died_on) AS INTEGER) AS year, area_code, hispanic_origin_code, race_code, sex,
           CASE WHEN age_years > 100 THEN 100 ELSE age_years END AS age, chapter_code, count(*)::BIGINT AS deaths
    FROM cur_ch GROUP BY ALL
)"""

RECORDS_TO_EXPORT_COUNTS_SQL = "WITH " + EXPORT_GRAIN_CTE + """
SELECT year, area_code, hispanic_origin_code, race_code, sex, age, chapter_code, deaths FROM grain
"""


def _reconciliation() -> str:
    from ratekit.jobs.analyses_sql import CURRENT_LINES_CTE

    return "WITH " + EXPORT_GRAIN_CTE + "," + CURRENT_LINES_CTE + """,
rs AS (
    SELECT year, area_code, chapter_code, sum(deaths)::BIGINT AS record_deaths
    FROM grain WHERE year IN (2022, 2023) GROUP BY ALL
),
ex AS (
    SELECT try_cast(trim(year_code) AS INTEGER) AS year, nullif(trim(area_code), '') AS area_code,
           nullif(trim(icd_chapter_code), '') AS chapter_code, try_cast(trim(deaths) AS DOUBLE) AS deaths
    FROM current_lines
),
es AS (
    SELECT year, area_code, chapter_code,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS export_deaths, true AS present
    FROM ex WHERE year IN (2022, 2023) GROUP BY ALL
)
SELECT coalesce(rs.year, es.year) AS year, coalesce(rs.area_code, es.area_code) AS area_code,
       coalesce(rs.chapter_code, es.chapter_code) AS chapter_code,
       coalesce(rs.record_deaths, 0)::BIGINT AS record_deaths,
       CASE WHEN es.present IS NULL THEN 0.0 ELSE es.export_deaths END AS export_deaths,
       coalesce(rs.record_deaths, 0) - (CASE WHEN es.present IS NULL THEN 0.0 ELSE es.export_deaths END)
           AS difference
FROM rs FULL OUTER JOIN es
  ON rs.year IS NOT DISTINCT FROM es.year AND rs.area_code IS NOT DISTINCT FROM es.area_code
 AND rs.chapter_code IS NOT DISTINCT FROM es.chapter_code
"""


RECORDS_VS_EXPORT_RECONCILIATION_SQL = _reconciliation()

AMENDMENT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM death_records),
ch AS (
    SELECT d.record_id, d.version, d.filed_at, c.chapter_code
    FROM d LEFT JOIN cause_chapters c ON substr(d.underlying_code, 1, 3) BETWEEN c.first_code AND c.last_code
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version ASC) AS lo,
              row_number() OVER (PARTITION BY record_id ORDER BY version DESC) AS hi,
              count(*) OVER (PARTITION BY record_id) AS n
    FROM ch
)
SELECT a.record_id, a.n::BIGINT AS n_versions, a.chapter_code AS first_chapter, b.chapter_code AS last_chapter,
       a.chapter_code IS DISTINCT FROM b.chapter_code AS chapter_changed,
       a.filed_at AS first_filed_at, b.filed_at AS last_filed_at
FROM r a JOIN r b ON a.record_id = b.record_id AND a.lo = 1 AND b.hi = 1
WHERE a.n > 1
"""

DUPLICATE_MESSAGE_AUDIT_SQL = """
WITH m AS (
    SELECT CAST(timezone('UTC', filed_at) AS DATE) AS filing_date, record_id, version, count(*) AS copies
    FROM death_records GROUP BY ALL
)
SELECT filing_date, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_messages,
       (sum(copies) - count(*))::BIGINT AS n_repeats, count(*) FILTER (WHERE version > 1)::BIGINT AS n_amendments
FROM m GROUP BY filing_date
"""

LATE_FILING_AUDIT_SQL = "WITH " + FIRST_FILING_CTE + """
SELECT month, area_code, count(*)::BIGINT AS n_records, count(*) FILTER (WHERE lag_days > 60)::BIGINT AS n_late,
       (count(*) FILTER (WHERE lag_days > 60) / count(*)) AS share_late
FROM lagged GROUP BY month, area_code
"""

PROVISIONAL_COMPLETENESS_SQL = "WITH " + FIRST_FILING_CTE + """
SELECT month, count(*)::BIGINT AS n_records,
       (count(*) FILTER (WHERE lag_days <= 30) / count(*)) AS within_30,
       (count(*) FILTER (WHERE lag_days <= 90) / count(*)) AS within_90
FROM lagged GROUP BY month
"""

APPROX_FREQUENT_CODES_SQL = "WITH " + CURRENT_CTE + """,
coded AS (SELECT underlying_code FROM cur WHERE underlying_code IS NOT NULL),
counts AS (SELECT underlying_code, count(*)::BIGINT AS est_count FROM coded GROUP BY ALL)
SELECT underlying_code, est_count FROM counts
WHERE est_count >= 0.01 * (SELECT count(*) FROM coded)
"""

NOWCAST_MONTHLY_DEATHS_SQL = "WITH " + FIRST_FILING_CTE + """,
known AS (
    SELECT month, area_code, year(month) * 12 + month(month) AS m,
           greatest(0, year(timezone('UTC', filed_at)) * 12 + month(timezone('UTC', filed_at)) - year(month) * 12 - month(month)) AS delay
    FROM lagged WHERE timezone('UTC', filed_at) < TIMESTAMP '2024-01-01' AND died_on < DATE '2024-01-01'
),
months AS (SELECT DISTINCT m, 2023 * 12 + 12 - m AS reached FROM known),
filed AS (
    SELECT m.m, m.reached, k.k, (SELECT count(*) FROM known n WHERE n.m = m.m AND n.delay <= k.k) AS c
    FROM months m CROSS JOIN range(0, 600) k(k) WHERE k.k <= m.reached
),
f AS (
    SELECT a.k, coalesce(sum(a.c) / nullif(sum(b.c), 0), 1) AS f
    FROM filed a JOIN filed b ON a.m = b.m AND b.k = a.k - 1 GROUP BY a.k
)
SELECT month, area_code, count(*)::BIGINT AS known,
       count(*) * coalesce((SELECT product(f) FROM f WHERE f.k > 2023 * 12 + 12 - known.m), 1)::DOUBLE AS estimate
FROM known GROUP BY month, area_code, m
"""

DEATH_RECORD_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (record_id, version) * FROM death_records),
h AS (SELECT *, min(filed_at) OVER (PARTITION BY record_id ORDER BY version
                                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to FROM v)
SELECT record_id, version, filed_at AS valid_from, valid_to, died_on, area_code, sex, hispanic_origin_code, race_code,
       age_years, underlying_code, cause_text
FROM h WHERE valid_to IS NULL OR filed_at < valid_to
"""

PROPORTIONATE_MORTALITY_RATIOS_SQL = "WITH " + CURRENT_CTE + """,
r AS (
    SELECT CASE WHEN hispanic_origin_code = 'H1' THEN 'hispanic' WHEN hispanic_origin_code IS NULL THEN 'other'
                WHEN race_code = 'R1' THEN 'white_nh' WHEN race_code = 'R2' THEN 'black_nh' ELSE 'other' END AS ethnicity,
           substr(underlying_code, 1, 3) AS cause, sex, least(9, greatest(0, age_years // 10)) AS band
    FROM cur WHERE age_years IS NOT NULL AND underlying_code IS NOT NULL
),
g AS (SELECT ethnicity, sex, band, count(*) AS n FROM r GROUP BY ALL),
c AS (SELECT cause, sex, band, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT sex, band, count(*) AS n FROM r GROUP BY ALL),
e AS (SELECT ethnicity, cause, sum(g.n * c.n / t.n) AS expected
      FROM g JOIN c USING (sex, band) JOIN t USING (sex, band) GROUP BY ALL),
o AS (SELECT ethnicity, cause, count(*) AS n FROM r GROUP BY ALL)
SELECT e.ethnicity, e.cause, coalesce(o.n, 0) AS observed, expected, coalesce(o.n, 0) / expected AS pmr
FROM e LEFT JOIN o ON e.ethnicity = o.ethnicity AND e.cause = o.cause
"""

DEATH_RECORD_VALIDATION_SQL = """
WITH v AS (SELECT DISTINCT ON (record_id, version) * FROM death_records),
p AS (
    SELECT v.record_id, v.version, list_filter([
        CASE WHEN age_years < 0 THEN 'age' END,
        CASE WHEN area_code NOT IN (SELECT area_code FROM areas) THEN 'area' END,
        CASE WHEN underlying_code IS NOT NULL AND c.chapter_code IS NULL THEN 'cause' END,
        CASE WHEN died_on > CAST(timezone('UTC', filed_at) AS DATE) THEN 'date' END,
        CASE WHEN hispanic_origin_code NOT IN ('H1', 'H2', 'H9') THEN 'origin' END,
        CASE WHEN sex = 'M' AND c.chapter_code = 'O00-O99' THEN 'pregnancy' END,
        CASE WHEN race_code NOT IN ('R1', 'R2', 'R3', 'R4') THEN 'race' END,
        CASE WHEN sex NOT IN ('F', 'M', 'U') THEN 'sex' END,
        CASE WHEN version < 1 OR (version > 1 AND (record_id, version - 1) NOT IN (SELECT (record_id, version) FROM v)) THEN 'version' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM v LEFT JOIN cause_chapters c ON substr(underlying_code, 1, 3) BETWEEN c.first_code AND c.last_code
)
SELECT record_id, version, problems FROM p WHERE len(problems) > 0
"""

CAUSE_SURGE_SCAN_SQL = "WITH " + CURRENT_CTE + """,
weekly AS (
    SELECT area_code, chapter_code, date_trunc('week', died_on)::DATE AS week, count(*) AS n
    FROM cur_ch WHERE chapter_code IS NOT NULL GROUP BY ALL
),
-- Every week of the data, with or without deaths, may start a window.
starts AS (SELECT DISTINCT week AS first_week FROM weekly),
spans AS (SELECT first_week, n_weeks::INTEGER AS n_weeks FROM starts, range(1, 9) r(n_weeks)),
cause AS (
    SELECT area_code, chapter_code, first_week, n_weeks, sum(n) AS deaths
    FROM weekly JOIN spans ON week BETWEEN first_week AND first_week + 7 * (n_weeks - 1) GROUP BY ALL
),
area AS (SELECT area_code, first_week, n_weeks, sum(deaths) AS deaths FROM cause GROUP BY ALL),
totals AS (
    SELECT area_code, chapter_code, sum(n) AS total, sum(sum(n)) OVER (PARTITION BY area_code) AS area_total
    FROM weekly GROUP BY area_code, chapter_code
),
compared AS (
    SELECT c.*, t.total, t.total * a.deaths / t.area_total AS expected
    FROM cause c JOIN area a USING (area_code, first_week, n_weeks) JOIN totals t USING (area_code, chapter_code)
),
scored AS (
    SELECT *, deaths * ln(deaths / expected)
              + CASE WHEN total > deaths THEN (total - deaths) * ln((total - deaths) / (total - expected)) ELSE 0 END AS score
    FROM compared WHERE deaths > expected
)
SELECT area_code, chapter_code, first_week, n_weeks, deaths::BIGINT AS deaths, expected, score FROM scored
QUALIFY row_number() OVER (PARTITION BY area_code, chapter_code ORDER BY round(score, 9) DESC, n_weeks, first_week) = 1
"""
