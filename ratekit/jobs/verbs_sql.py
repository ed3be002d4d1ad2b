"""Reference SQL (DuckDB dialect) for the jobs that apply one table verb each.

Built on the common steps of ``analyses_sql``: ``current_lines`` (distinct
data lines of the current files), ``kept`` (typed lines with a population),
``tidy`` and ``st`` (strata with summed deaths and population).
"""

from ratekit.jobs.analyses_sql import (
    CURRENT_LINES_CTE,
    DISPARITY_SUMMARY_SQL,
    GROUP_SUMS_CTE,
    STRATA_SUMMED_CTE,
    TIDY_COUNTS_SQL,
    TIDY_CTE,
    TYPED_CTE,
)
from ratekit.jobs.landing_sql import CODE_PAIR_CHECK_SQL

# The export's code columns, one per coded dimension.
_CODE_COLUMNS = [
    "year_code",
    "area_code",
    "hispanic_origin_code",
    "race_code",
    "gender_code",
    "single_year_ages_code",
    "icd_chapter_code",
]

_AGE_RATES_CTE = STRATA_SUMMED_CTE + """,
ar AS (SELECT *, 1e5 * deaths / nullif(population, 0) AS death_rate FROM st)"""

EXPORT_ANALYSIS_COLUMNS_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT area_code, year_code, hispanic_origin, race, gender, single_year_ages_code,
       icd_chapter_code, deaths, population
FROM current_lines
"""

TYPED_EXPORT_LINES_SQL = "WITH " + TYPED_CTE + """
SELECT area_code, year, ethnicity, gender, age, icd_code, deaths, population FROM kept
"""

UNPARSED_POPULATION_LINES_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT source_file, line_no, area_code, year_code, deaths, population
FROM current_lines
WHERE try_cast(trim(population) AS DOUBLE) IS NULL
"""

BASELINE_AGE_RATES_SQL = "WITH " + _AGE_RATES_CTE + """
SELECT ethnicity, gender, age, deaths, population, death_rate
FROM ar WHERE ethnicity = 'white_nh' AND gender = 'Female'
"""

PAIRWISE_GROUP_AGE_RATES_SQL = "WITH " + _AGE_RATES_CTE + """
SELECT ethnicity, gender, age, deaths, population, death_rate
FROM ar WHERE ethnicity IN ('black_nh', 'white_nh')
"""

AGE_RATE_RATIOS_SQL = "WITH " + STRATA_SUMMED_CTE + """,
r AS (SELECT *, deaths / nullif(population, 0) AS rate FROM st),
b AS (SELECT age, rate AS baseline_rate FROM r WHERE ethnicity = 'white_nh' AND gender = 'Female')
SELECT r.ethnicity, r.gender, r.age, r.rate AS rate, b.baseline_rate AS baseline_rate,
       (r.rate / nullif(b.baseline_rate, 0)) AS relative_rate
FROM r LEFT JOIN b ON r.age IS NOT DISTINCT FROM b.age
"""

DISPARITY_SUMMARY_JOINED_SQL = DISPARITY_SUMMARY_SQL

GROUP_DEATH_SUMS_SQL = "WITH " + GROUP_SUMS_CTE + """
SELECT ethnicity, gender, deaths, population FROM grp
"""

TIDY_ROWS_BY_GROUP_SQL = "WITH " + TIDY_CTE + """
SELECT ethnicity, gender, count(*)::BIGINT AS n FROM tidy GROUP BY ethnicity, gender
"""

EXPORT_DISTINCT_CODES_SQL = "WITH " + CURRENT_LINES_CTE + "\nSELECT " + ",\n       ".join(
    f"(count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END)::BIGINT AS n_{c}"
    for c in _CODE_COLUMNS
) + "\nFROM current_lines\n"

KEY_COMBINATIONS_SQL = "WITH " + TYPED_CTE + """
SELECT (SELECT count(*) FROM kept)::BIGINT AS n_lines,
       (SELECT count(*) FROM (SELECT DISTINCT ethnicity, gender, age, icd_code FROM kept))::BIGINT
           AS n_combinations
"""

MEAN_AGE_RATES_SQL = "WITH " + _AGE_RATES_CTE + """
SELECT ethnicity, gender,
       (CASE WHEN count(death_rate) = count(*) THEN avg(death_rate) END) AS mean_rate,
       (avg(death_rate)) AS mean_rate_present
FROM ar GROUP BY ethnicity, gender
"""

STRATUM_DEATH_TOTALS_SQL = "WITH " + TIDY_CTE + """
SELECT ethnicity, gender, age, icd_code, deaths, population,
       CASE WHEN count(deaths) OVER w = count(*) OVER w THEN sum(deaths) OVER w END AS stratum_deaths
FROM tidy
WINDOW w AS (PARTITION BY ethnicity, gender, age)
"""

GROUP_RATE_RANKS_SQL = "WITH " + _AGE_RATES_CTE + """,
lab AS (SELECT *, coalesce(ethnicity, 'NA') || '_' || coalesce(gender, 'NA') AS eth_gender FROM ar),
med AS (SELECT eth_gender, median(death_rate) AS m FROM lab GROUP BY eth_gender),
pos AS (
    SELECT eth_gender, row_number() OVER (ORDER BY m ASC NULLS LAST, eth_gender ASC NULLS LAST) AS position
    FROM med
)
SELECT lab.ethnicity, lab.gender, lab.age, lab.death_rate AS death_rate, lab.eth_gender,
       pos.position::INTEGER AS position
FROM lab JOIN pos ON lab.eth_gender = pos.eth_gender
"""

SORTED_TIDY_COUNTS_SQL = TIDY_COUNTS_SQL

AGE_RATES_WIDE_SQL = "WITH " + _AGE_RATES_CTE + """
SELECT gender, age,
       (max(death_rate) FILTER (WHERE ethnicity = 'black_nh')) AS black_nh,
       (max(death_rate) FILTER (WHERE ethnicity = 'hispanic')) AS hispanic,
       (max(death_rate) FILTER (WHERE ethnicity = 'other')) AS other,
       (max(death_rate) FILTER (WHERE ethnicity = 'white_nh')) AS white_nh
FROM ar GROUP BY gender, age
"""

ETHNICITY_RECODE_TABLE_SQL = "WITH " + CURRENT_LINES_CTE + """,
t AS (SELECT nullif(trim(hispanic_origin), '') AS hispanic_origin, nullif(trim(race), '') AS race FROM current_lines)
SELECT hispanic_origin, race,
       CASE
           WHEN hispanic_origin = 'Hispanic or Latino' THEN 'hispanic'
           WHEN hispanic_origin IS NOT NULL AND race = 'White' THEN 'white_nh'
           WHEN hispanic_origin IS NOT NULL AND race = 'Black or African American' THEN 'black_nh'
           ELSE 'other'
       END AS ethnicity,
       count(*)::BIGINT AS n_lines
FROM t GROUP BY hispanic_origin, race
"""

CAUSE_GROUP_LABELS_SQL = "WITH " + TIDY_CTE + """
SELECT icd_code,
       CASE WHEN icd_code = 'V01-Y89' THEN 'External causes'
            WHEN icd_code <> 'V01-Y89' THEN 'Other causes' END AS cause_group
FROM (SELECT DISTINCT icd_code FROM tidy)
"""

EXPORT_NUMBER_PARSE_AUDIT_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT 'deaths' AS measure, count(*)::BIGINT AS n_lines,
       count(try_cast(trim(deaths) AS DOUBLE))::BIGINT AS n_numbers,
       (count(*) - count(try_cast(trim(deaths) AS DOUBLE)))::BIGINT AS n_not_numbers
FROM current_lines
UNION ALL
SELECT 'population', count(*)::BIGINT,
       count(try_cast(trim(population) AS DOUBLE))::BIGINT,
       (count(*) - count(try_cast(trim(population) AS DOUBLE)))::BIGINT
FROM current_lines
"""

CAUSE_CODE_ONE_TO_ONE_SQL = "WITH " + CURRENT_LINES_CTE + """,
c AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT icd_chapter FROM current_lines))::BIGINT AS n_left,
           (SELECT count(*) FROM (SELECT DISTINCT icd_chapter_code FROM current_lines))::BIGINT AS n_right,
           (SELECT count(*) FROM (SELECT DISTINCT icd_chapter, icd_chapter_code FROM current_lines))::BIGINT
               AS n_pairs
)
SELECT n_left, n_right, n_pairs, n_left = n_right AND n_right = n_pairs AS is_one_to_one FROM c
"""

PAIR_CHECK_MESSAGES_SQL = "SELECT *, pair || ' labels and codes ' || CASE WHEN one_to_one THEN 'map one-to-one' " \
    "ELSE 'do not map one-to-one' END AS message FROM (" + CODE_PAIR_CHECK_SQL + ")"

AGE_RATE_SLOPES_SQL = "WITH " + _AGE_RATES_CTE + """,
fit AS (SELECT * FROM ar WHERE death_rate > 0 AND age IS NOT NULL),
g AS (SELECT DISTINCT ethnicity, gender FROM ar)
SELECT g.ethnicity, g.gender, count(fit.age)::BIGINT AS n_ages,
       (CASE WHEN count(DISTINCT fit.age) >= 2 THEN regr_slope(log10(fit.death_rate), fit.age) END)
           AS log_rate_slope
FROM g LEFT JOIN fit ON g.ethnicity IS NOT DISTINCT FROM fit.ethnicity AND g.gender IS NOT DISTINCT FROM fit.gender
GROUP BY g.ethnicity, g.gender
"""
