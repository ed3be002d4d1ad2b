"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

DAILY_FILING_COUNTS_STREAM_SQL = """
WITH m AS (SELECT DISTINCT CAST(timezone('UTC', filed_at) AS DATE) AS filing_date, area_code, record_id, version
           FROM death_records)
SELECT filing_date, area_code, count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE version = 1)::BIGINT AS n_new,
       count(*) FILTER (WHERE version > 1)::BIGINT AS n_amended
FROM m GROUP BY ALL
"""

WEEKLY_DEATH_COUNTS_STREAM_SQL = """
WITH first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version) AS rn FROM death_records
    ) WHERE rn = 1
),
w AS (SELECT *, CAST(date_trunc('week', died_on) AS DATE) AS week_start FROM first)
SELECT week_start, area_code, count(*)::BIGINT AS deaths
FROM w WHERE timezone('UTC', filed_at) < week_start + INTERVAL 35 DAY
GROUP BY ALL
"""

UNCODED_BACKLOG_BY_WEEK_SQL = """
WITH bounds AS (
    SELECT date_trunc('week', timezone('UTC', min(filed_at))) + INTERVAL 7 DAY AS lo,
           date_trunc('week', timezone('UTC', max(filed_at))) + INTERVAL 7 DAY AS hi
    FROM death_records
),
weeks AS (SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS week_end FROM bounds),
st AS (
    SELECT w.week_end, r.record_id, arg_max(r.underlying_code IS NULL, r.version) AS uncoded
    FROM weeks w JOIN death_records r ON timezone('UTC', r.filed_at) < w.week_end
    GROUP BY ALL
)
SELECT timezone('UTC', w.week_end) AS week_end, count(st.record_id)::BIGINT AS known,
       count(st.record_id) FILTER (WHERE st.uncoded)::BIGINT AS backlog
FROM weeks w LEFT JOIN st ON st.week_end = w.week_end
GROUP BY w.week_end
"""

CHAPTER_COUNTS_BY_MONTH_STREAM_SQL = """
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version DESC) AS rn FROM death_records
    ) WHERE rn = 1
)
SELECT CAST(date_trunc('month', cur.died_on) AS DATE) AS month, c.chapter_code, count(*)::BIGINT AS deaths
FROM cur LEFT JOIN cause_chapters c ON substr(cur.underlying_code, 1, 3) BETWEEN c.first_code AND c.last_code
GROUP BY ALL
"""
