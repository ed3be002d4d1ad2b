"""Reference SQL (DuckDB dialect) for the national analyses.

Each constant restates one job's result in plain SQL over the landing
tables, registered as views under their table names. The tests run both and
compare.
"""

# Distinct data lines of every slice's current file, values as stored.
CURRENT_LINES_CTE = """
data_lines AS (
    SELECT * FROM mortality_export
    WHERE coalesce(trim(notes) IN ('', 'NA'), true)
),
file_rank AS (
    SELECT area_code, year_code, source_file,
           row_number() OVER (PARTITION BY area_code, year_code
                              ORDER BY max(exported_at) DESC, source_file DESC) AS rn
    FROM data_lines
    GROUP BY area_code, year_code, source_file
),
current_lines AS (
    SELECT DISTINCT ON (l.source_file, l.line_no) l.*
    FROM data_lines l
    JOIN file_rank f
      ON l.area_code IS NOT DISTINCT FROM f.area_code
     AND l.year_code IS NOT DISTINCT FROM f.year_code
     AND l.source_file = f.source_file
    WHERE f.rn = 1
)"""

# Trimmed, recoded and cast current lines; lines without a population dropped.
TYPED_CTE = CURRENT_LINES_CTE + """,
typed AS (
    SELECT
        nullif(trim(area_code), '') AS area_code,
        try_cast(trim(year_code) AS INTEGER) AS year,
        CASE
            WHEN nullif(trim(hispanic_origin), '') = 'Hispanic or Latino' THEN 'hispanic'
            WHEN nullif(trim(hispanic_origin), '') IS NOT NULL
                 AND nullif(trim(race), '') = 'White' THEN 'white_nh'
            WHEN nullif(trim(hispanic_origin), '') IS NOT NULL
                 AND nullif(trim(race), '') = 'Black or African American' THEN 'black_nh'
            ELSE 'other'
        END AS ethnicity,
        coalesce(trim(hispanic_origin) = 'Not Stated', false) AS unstated_origin,
        nullif(trim(gender), '') AS gender,
        try_cast(trim(single_year_ages_code) AS INTEGER) AS age,
        nullif(trim(icd_chapter_code), '') AS icd_code,
        try_cast(trim(deaths) AS DOUBLE) AS deaths,
        try_cast(trim(population) AS DOUBLE) AS population
    FROM current_lines
),
kept AS (SELECT * FROM typed WHERE population IS NOT NULL)"""

TIDY_CTE = TYPED_CTE + """,
tidy AS (
    SELECT ethnicity, gender, age, icd_code,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS deaths,
           CASE WHEN count(population) = count(*) THEN sum(population) END::DOUBLE AS population
    FROM kept
    GROUP BY ethnicity, gender, age, icd_code
)"""

TIDY_COUNTS_SQL = "WITH " + TIDY_CTE + """
SELECT ethnicity, gender, age, icd_code, deaths, population FROM tidy
"""

RECOVERED_TIDY_COUNTS_SQL = "WITH " + TIDY_CTE + """,
lost AS (
    SELECT row_number() OVER () AS id, ethnicity, gender, age, icd_code, unstated_origin, deaths
    FROM typed WHERE population IS NULL AND deaths > 0
),
shares AS (
    SELECT t.ethnicity, t.gender, t.age, t.icd_code,
           l.deaths * t.deaths / sum(t.deaths) OVER (PARTITION BY l.id) AS share
    FROM lost l JOIN tidy t
      ON t.deaths > 0
     AND t.gender IS NOT DISTINCT FROM l.gender AND t.icd_code IS NOT DISTINCT FROM l.icd_code
     AND (l.age IS NULL OR t.age = l.age) AND (l.unstated_origin OR t.ethnicity = l.ethnicity)
),
gains AS (SELECT ethnicity, gender, age, icd_code, sum(share) AS gain FROM shares GROUP BY ALL)
SELECT t.*, t.deaths + coalesce(g.gain, 0) AS adjusted_deaths
FROM tidy t LEFT JOIN gains g
  ON t.ethnicity = g.ethnicity AND t.gender IS NOT DISTINCT FROM g.gender
 AND t.age IS NOT DISTINCT FROM g.age AND t.icd_code IS NOT DISTINCT FROM g.icd_code
"""

LINE_ACCOUNT_SQL = "WITH " + CURRENT_LINES_CTE + """,
counted AS (
    SELECT m.*, row_number() OVER (PARTITION BY source_file, line_no) AS copy,
           coalesce(trim(notes) IN ('', 'NA'), true) AS is_data
    FROM mortality_export m
),
fates AS (
    SELECT source_file, coalesce(try_cast(trim(deaths) AS DOUBLE), 0) AS deaths,
           CASE WHEN copy > 1 THEN 'repeated'
                WHEN NOT is_data THEN 'footer'
                WHEN (source_file, line_no) NOT IN (SELECT (source_file, line_no) FROM current_lines) THEN 'superseded'
                WHEN try_cast(trim(population) AS DOUBLE) IS NULL THEN 'no_population'
                ELSE 'released' END AS fate
    FROM counted
)
SELECT source_file, fate, count(*) AS n_lines, sum(deaths) AS deaths FROM fates GROUP BY ALL
"""

# Strict sums per (ethnicity, gender).
GROUP_SUMS_CTE = TIDY_CTE + """,
grp AS (
    SELECT ethnicity, gender,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS deaths,
           CASE WHEN count(population) = count(*) THEN sum(population) END::DOUBLE AS population
    FROM tidy GROUP BY ethnicity, gender
),
crude AS (
    SELECT *, 1e5 * deaths / nullif(population, 0) AS death_rate FROM grp
)"""

CRUDE_RATES_SQL = "WITH " + GROUP_SUMS_CTE + """
SELECT ethnicity, gender, deaths, population, death_rate FROM crude
"""

CRUDE_RATES_ONCE_SQL = "WITH " + TIDY_CTE + """,
st AS (
    SELECT ethnicity, gender, age,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS deaths,
           max(population) AS population
    FROM tidy GROUP BY ethnicity, gender, age
),
grp AS (
    SELECT ethnicity, gender,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS deaths,
           CASE WHEN count(population) = count(*) THEN sum(population) END::DOUBLE AS population
    FROM st GROUP BY ethnicity, gender
)
SELECT ethnicity, gender, deaths, population,
       (1e5 * deaths / nullif(population, 0)) AS death_rate
FROM grp
"""

CRUDE_RATE_RATIOS_SQL = "WITH " + GROUP_SUMS_CTE + """,
base AS (
    SELECT (SELECT death_rate FROM crude WHERE ethnicity = 'white_nh' AND gender = 'Female') AS r
),
rel AS (
    SELECT c.ethnicity, c.gender, c.death_rate,
           c.death_rate / nullif(b.r, 0) AS relative_rate,
           coalesce(c.ethnicity, 'NA') || '_' || coalesce(c.gender, 'NA') AS eth_gender
    FROM crude c, base b
)
SELECT ethnicity, gender, death_rate, relative_rate,
       eth_gender,
       CAST(row_number() OVER (ORDER BY relative_rate ASC NULLS LAST, eth_gender ASC NULLS LAST) AS INTEGER) AS rank
FROM rel
"""

POPULATION_STRUCTURE_SQL = "WITH " + TIDY_CTE + """,
st AS (
    SELECT ethnicity, gender, age,
           CASE WHEN count(population) = count(*) THEN sum(population) END::DOUBLE AS population
    FROM tidy GROUP BY ethnicity, gender, age
),
tot AS (
    SELECT *,
           CASE WHEN count(population) OVER w = count(*) OVER w THEN sum(population) OVER w END AS total
    FROM st WINDOW w AS (PARTITION BY ethnicity, gender)
)
SELECT ethnicity, gender, age, population, (population / nullif(total, 0)) AS prop_of_pop FROM tot
"""

MEAN_AGE_SQL = "WITH " + TIDY_CTE + """
SELECT ethnicity, gender,
       (
         (CASE WHEN count(age * population) = count(*) THEN sum(age * population) END)
         / nullif(CASE WHEN count(population) = count(*) THEN sum(population) END, 0)) AS mean_age
FROM tidy GROUP BY ethnicity, gender
"""

STRATA_SUMMED_CTE = TIDY_CTE + """,
st AS (
    SELECT ethnicity, gender, age,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS deaths,
           CASE WHEN count(population) = count(*) THEN sum(population) END::DOUBLE AS population
    FROM tidy GROUP BY ethnicity, gender, age
)"""

STRATA_ONCE_CTE = TIDY_CTE + """,
st AS (
    SELECT ethnicity, gender, age,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS deaths,
           max(population)::DOUBLE AS population
    FROM tidy GROUP BY ethnicity, gender, age
)"""

AGE_SPECIFIC_RATES_SQL = "WITH " + STRATA_SUMMED_CTE + """
SELECT ethnicity, gender, age, deaths, population,
       (1e5 * deaths / nullif(population, 0)) AS death_rate
FROM st
"""

AGE_SPECIFIC_RATES_ONCE_SQL = "WITH " + STRATA_ONCE_CTE + """
SELECT ethnicity, gender, age, deaths, population,
       (1e5 * deaths / nullif(population, 0)) AS death_rate
FROM st
"""

LOG_RATE_CURVES_SQL = "WITH " + STRATA_SUMMED_CTE + """,
r AS (SELECT ethnicity, gender, age, 1e5 * deaths / nullif(population, 0) AS death_rate FROM st)
SELECT ethnicity, gender, age, death_rate,
       (CASE WHEN death_rate > 0 THEN log10(death_rate / 1e6) END) AS log_death_rate
FROM r
"""

PAIRWISE_CTE = TIDY_CTE + """,
s AS (
    SELECT gender, age, ethnicity,
           (CASE WHEN count(deaths) = count(*) THEN sum(deaths) END)
           / nullif(CASE WHEN count(population) = count(*) THEN sum(population) END, 0) AS rate
    FROM tidy WHERE ethnicity IN ('black_nh', 'white_nh')
    GROUP BY gender, age, ethnicity
),
wide AS (
    SELECT gender, age,
           max(CASE WHEN ethnicity = 'black_nh' THEN rate END) AS black_nh,
           max(CASE WHEN ethnicity = 'white_nh' THEN rate END) AS white_nh
    FROM s GROUP BY gender, age
),
rel AS (
    SELECT *, black_nh / nullif(white_nh, 0) AS relative_mortality FROM wide
),
pw AS (
    SELECT *,
           CASE WHEN count(relative_mortality) OVER w = count(*) OVER w
                THEN avg(relative_mortality) OVER w END AS avg_relative_mortality
    FROM rel WINDOW w AS (PARTITION BY gender)
)"""

PAIRWISE_RATE_RATIO_SQL = "WITH " + PAIRWISE_CTE + """
SELECT gender, age, black_nh, white_nh,
       relative_mortality,
       avg_relative_mortality
FROM pw
"""

PAIRWISE_RATIO_SUMMARY_SQL = "WITH " + PAIRWISE_CTE + """
SELECT DISTINCT gender, avg_relative_mortality FROM pw
"""


def _age_matched(strata_cte: str) -> str:
    return "WITH " + strata_cte + """,
r AS (SELECT *, deaths / nullif(population, 0) AS rate FROM st),
b AS (SELECT age, rate AS base_rate FROM r WHERE ethnicity = 'white_nh' AND gender = 'Female'),
rel AS (
    SELECT r.ethnicity, r.gender, r.age, r.rate / nullif(b.base_rate, 0) AS relative_rate
    FROM r LEFT JOIN b ON r.age IS NOT DISTINCT FROM b.age
),
g AS (
    SELECT ethnicity, gender,
           CASE WHEN count(relative_rate) = count(*) THEN avg(relative_rate) END AS avg_rel_death_rate,
           coalesce(ethnicity, 'NA') || '_' || coalesce(gender, 'NA') AS eth_gender
    FROM rel GROUP BY ethnicity, gender
)
SELECT ethnicity, gender, avg_rel_death_rate, eth_gender,
       CAST(row_number() OVER (ORDER BY avg_rel_death_rate ASC NULLS LAST, eth_gender ASC NULLS LAST) AS INTEGER)
           AS rank
FROM g
"""


AGE_MATCHED_RATIOS_SQL = _age_matched(STRATA_SUMMED_CTE)
AGE_MATCHED_RATIOS_ONCE_SQL = _age_matched(STRATA_ONCE_CTE)

RISK_CTE = TIDY_CTE + """,
rk AS (SELECT *, deaths / nullif(population, 0) AS death_risk FROM tidy),
bk AS (
    SELECT age, icd_code, death_risk AS reference_risk FROM rk
    WHERE ethnicity = 'white_nh' AND gender = 'Female'
),
risk AS (
    SELECT rk.ethnicity, rk.gender, rk.age, rk.icd_code, rk.deaths, rk.population, rk.death_risk,
           bk.reference_risk, rk.death_risk / nullif(bk.reference_risk, 0) AS relative_risk
    FROM rk LEFT JOIN bk ON rk.age IS NOT DISTINCT FROM bk.age AND rk.icd_code IS NOT DISTINCT FROM bk.icd_code
)"""

CAUSE_RELATIVE_RISK_SQL = "WITH " + RISK_CTE + """
SELECT ethnicity, gender, age, icd_code, death_risk,
       reference_risk, relative_risk
FROM risk
"""

CAUSE_PREVALENCE_SQL = "WITH " + TIDY_CTE + """,
p AS (
    SELECT ethnicity, gender, icd_code,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS deaths,
           CASE WHEN count(population) = count(*) THEN sum(population) END::DOUBLE AS population
    FROM tidy GROUP BY ethnicity, gender, icd_code
)
SELECT ethnicity, gender, icd_code, deaths, population,
       (deaths / nullif(population, 0)) AS prevalence
FROM p
"""

DISPARITY_SUMMARY_SQL = "WITH " + RISK_CTE + """,
g AS (
    SELECT ethnicity, gender, icd_code,
           bool_or(relative_risk = 0) AS has_zero,
           count(relative_risk) AS n,
           avg(ln(CASE WHEN relative_risk > 0 THEN relative_risk END)) AS lm,
           (CASE WHEN count(deaths) = count(*) THEN sum(deaths) END)
             / nullif(CASE WHEN count(population) = count(*) THEN sum(population) END, 0) AS prevalence
    FROM risk GROUP BY ethnicity, gender, icd_code
)
SELECT ethnicity, gender, icd_code,
       (CASE WHEN coalesce(has_zero, false) OR n = 0 THEN NULL ELSE lm END) AS log_rel,
       (CASE WHEN has_zero THEN 0.0 WHEN n > 0 THEN exp(lm) END) AS avg_rel,
       prevalence
FROM g
"""

CAUSE_MIX_CTE = TIDY_CTE + """,
mix AS (
    SELECT ethnicity, gender, age, icd_code, deaths,
           CASE WHEN count(deaths) OVER w = count(*) OVER w THEN sum(deaths) OVER w END AS total_deaths
    FROM tidy WINDOW w AS (PARTITION BY ethnicity, gender, age)
),
mixp AS (SELECT *, deaths / nullif(total_deaths, 0) AS prop_deaths_by_code FROM mix)"""

CAUSE_MIX_SQL = "WITH " + CAUSE_MIX_CTE + """
SELECT ethnicity, gender, age, icd_code, deaths, total_deaths,
       prop_deaths_by_code
FROM mixp
"""

CAUSE_MIX_STACK_BANDS_SQL = "WITH " + CAUSE_MIX_CTE + """,
b AS (
    SELECT *,
           CASE WHEN count(prop_deaths_by_code) OVER s = count(*) OVER s THEN
               coalesce(sum(prop_deaths_by_code) OVER (
                   PARTITION BY ethnicity, gender, age ORDER BY icd_code DESC NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS band_low
    FROM mixp WINDOW s AS (PARTITION BY ethnicity, gender, age)
)
SELECT ethnicity, gender, age, icd_code, prop_deaths_by_code,
       band_low, (band_low + prop_deaths_by_code) AS band_high
FROM b
"""

GRAIN_AUDIT_SQL = "WITH " + TIDY_CTE + """,
h AS (SELECT age, icd_code, gender FROM tidy WHERE ethnicity = 'hispanic'),
grid AS (
    SELECT a.age, c.icd_code, g.gender
    FROM (SELECT DISTINCT age FROM h WHERE age IS NOT NULL) a,
         (SELECT DISTINCT icd_code FROM h WHERE icd_code IS NOT NULL) c,
         (SELECT DISTINCT gender FROM h WHERE gender IS NOT NULL) g
)
SELECT grid.age, grid.icd_code, grid.gender,
       (SELECT count(*) FROM h WHERE h.age = grid.age AND h.icd_code = grid.icd_code
                                AND h.gender = grid.gender)::BIGINT AS n
FROM grid
"""

COLLAPSED_CTE = TIDY_CTE + """,
grp AS (
    SELECT *, CASE WHEN icd_code = 'V01-Y89' THEN 'External causes'
                   WHEN icd_code IS NOT NULL THEN 'Other causes' END AS is_external
    FROM tidy
),
agg AS (
    SELECT ethnicity, gender, age, is_external,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS deaths,
           arg_min(population, icd_code)::DOUBLE AS population_k,
           min(population) FILTER (WHERE icd_code IS NULL)::DOUBLE AS population_null
    FROM grp GROUP BY ethnicity, gender, age, is_external
),
coll AS (
    SELECT ethnicity, gender, age, is_external, deaths,
           coalesce(population_k, population_null) AS population,
           CASE WHEN count(deaths) OVER w = count(*) OVER w THEN sum(deaths) OVER w END AS total_deaths
    FROM agg WINDOW w AS (PARTITION BY ethnicity, gender, age)
)"""

COLLAPSED_CAUSE_MIX_SQL = "WITH " + COLLAPSED_CTE + """
SELECT ethnicity, gender, age, is_external, deaths, population, total_deaths,
       (deaths / nullif(total_deaths, 0)) AS prop_deaths_by_code
FROM coll
"""

FOCUS_CAUSE_SHARE_SQL = "WITH " + COLLAPSED_CTE + """
SELECT ethnicity, gender, age, is_external, deaths, population, total_deaths,
       (deaths / nullif(total_deaths, 0)) AS prop_deaths_by_code
FROM coll WHERE is_external = 'External causes'
"""

POOLED_POPULATION_AUDIT_SQL = "WITH " + TIDY_CTE + """
SELECT ethnicity, gender, age, count(*)::BIGINT AS n_causes,
       min(population)::DOUBLE AS min_population, max(population)::DOUBLE AS max_population,
       coalesce(min(population) <> max(population), false) AS varies
FROM tidy GROUP BY ethnicity, gender, age
"""

LEADING_CAUSES_BY_GROUP_SQL = "WITH " + TIDY_CTE + """,
per AS (
    SELECT ethnicity, gender, icd_code,
           CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE AS deaths
    FROM tidy GROUP BY ethnicity, gender, icd_code
),
r AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY ethnicity, gender
                                   ORDER BY deaths DESC NULLS LAST, icd_code ASC NULLS LAST) AS INTEGER) AS rank,
           CASE WHEN count(deaths) OVER g = count(*) OVER g THEN sum(deaths) OVER g END AS total
    FROM per WINDOW g AS (PARTITION BY ethnicity, gender)
)
SELECT ethnicity, gender, rank, icd_code, deaths, (deaths / nullif(total, 0)) AS share
FROM r WHERE rank <= 5
"""
