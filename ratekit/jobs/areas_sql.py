"""Reference SQL (DuckDB dialect) for the geographic, trend and standardization jobs."""

from ratekit.jobs.analyses_sql import TIDY_CTE, TYPED_CTE

STRICT_D = "CASE WHEN count(deaths) = count(*) THEN sum(deaths) END::DOUBLE"
STRICT_P = "CASE WHEN count(population) = count(*) THEN sum(population) END::DOUBLE"

AREA_TIDY_CTE = TYPED_CTE + f""",
area_tidy AS (
    SELECT area_code, year, ethnicity, gender, age, icd_code,
           {STRICT_D} AS deaths, {STRICT_P} AS population
    FROM kept GROUP BY area_code, year, ethnicity, gender, age, icd_code
)"""

AREA_TIDY_COUNTS_SQL = "WITH " + AREA_TIDY_CTE + """
SELECT area_code, year, ethnicity, gender, age, icd_code, deaths, population FROM area_tidy
"""

AREA_CRUDE_RATES_SQL = "WITH " + AREA_TIDY_CTE + f""",
g AS (SELECT area_code, ethnicity, gender, {STRICT_D} AS deaths, {STRICT_P} AS population
      FROM area_tidy GROUP BY ALL)
SELECT area_code, ethnicity, gender, deaths, population, (1e5 * deaths / nullif(population, 0)) AS death_rate
FROM g
"""

AREA_AGE_MATCHED_RATIOS_SQL = "WITH " + AREA_TIDY_CTE + f""",
st AS (SELECT area_code, ethnicity, gender, age, {STRICT_D} AS deaths, {STRICT_P} AS population
       FROM area_tidy GROUP BY ALL),
r AS (SELECT *, deaths / nullif(population, 0) AS rate FROM st),
b AS (SELECT area_code, age, rate AS base_rate FROM r WHERE ethnicity = 'white_nh' AND gender = 'Female'),
rel AS (
    SELECT r.*, r.rate / nullif(b.base_rate, 0) AS relative_rate
    FROM r LEFT JOIN b ON r.area_code IS NOT DISTINCT FROM b.area_code AND r.age IS NOT DISTINCT FROM b.age
)
SELECT area_code, ethnicity, gender,
       (CASE WHEN count(relative_rate) = count(*) THEN avg(relative_rate) END) AS avg_rel_death_rate,
       count(*)::BIGINT AS n_ages
FROM rel GROUP BY area_code, ethnicity, gender
"""

STATE_DISPARITY_SUMMARY_SQL = "WITH " + AREA_TIDY_CTE + f""",
pa AS (SELECT area_code, ethnicity, gender, age, icd_code, {STRICT_D} AS deaths, {STRICT_P} AS population
       FROM area_tidy GROUP BY ALL),
ps AS (SELECT a.state_code, pa.ethnicity, pa.gender, pa.age, pa.icd_code,
              CASE WHEN count(pa.deaths) = count(*) THEN sum(pa.deaths) END::DOUBLE AS deaths,
              CASE WHEN count(pa.population) = count(*) THEN sum(pa.population) END::DOUBLE AS population
       FROM pa JOIN areas a ON pa.area_code = a.area_code GROUP BY ALL),
rk AS (SELECT *, deaths / nullif(population, 0) AS death_risk FROM ps),
bk AS (SELECT state_code, age, icd_code, death_risk AS reference_risk FROM rk
       WHERE ethnicity = 'white_nh' AND gender = 'Female'),
risk AS (
    SELECT rk.*, rk.death_risk / nullif(bk.reference_risk, 0) AS relative_risk
    FROM rk LEFT JOIN bk ON rk.state_code IS NOT DISTINCT FROM bk.state_code
     AND rk.age IS NOT DISTINCT FROM bk.age AND rk.icd_code IS NOT DISTINCT FROM bk.icd_code
),
g AS (
    SELECT state_code, ethnicity, gender, icd_code, bool_or(relative_risk = 0) AS has_zero,
           count(relative_risk) AS n, avg(ln(CASE WHEN relative_risk > 0 THEN relative_risk END)) AS lm,
           ({STRICT_D}) / nullif({STRICT_P}, 0) AS prevalence
    FROM risk GROUP BY ALL
)
SELECT state_code, ethnicity, gender, icd_code,
       (CASE WHEN coalesce(has_zero, false) OR n = 0 THEN NULL ELSE lm END) AS log_rel,
       (CASE WHEN has_zero THEN 0.0 WHEN n > 0 THEN exp(lm) END) AS avg_rel,
       prevalence
FROM g
"""

URBAN_CLASS_CRUDE_RATES_SQL = "WITH " + AREA_TIDY_CTE + f""",
pa AS (SELECT area_code, ethnicity, gender, {STRICT_D} AS deaths, {STRICT_P} AS population FROM area_tidy GROUP BY ALL),
c AS (SELECT a.urban_class, pa.ethnicity, pa.gender, pa.deaths, pa.population
      FROM pa LEFT JOIN areas a ON pa.area_code = a.area_code),
g AS (SELECT urban_class, ethnicity, gender, {STRICT_D} AS deaths, {STRICT_P} AS population FROM c GROUP BY ALL)
SELECT urban_class, ethnicity, gender, deaths, population,
       (1e5 * deaths / nullif(population, 0)) AS death_rate
FROM g
"""

TOP_DISPARITY_AREAS_SQL = "WITH " + AREA_TIDY_CTE + f""",
pe AS (SELECT area_code, ethnicity, {STRICT_D} AS deaths, {STRICT_P} AS population
       FROM area_tidy WHERE ethnicity IN ('black_nh', 'white_nh') GROUP BY ALL),
w AS (
    SELECT area_code,
           max(CASE WHEN ethnicity = 'black_nh' THEN deaths END) AS d_a,
           max(CASE WHEN ethnicity = 'black_nh' THEN population END) AS p_a,
           max(CASE WHEN ethnicity = 'white_nh' THEN deaths END) AS d_b,
           max(CASE WHEN ethnicity = 'white_nh' THEN population END) AS p_b
    FROM pe GROUP BY area_code
),
s AS (SELECT area_code, d_a / nullif(p_a, 0) AS black_nh_rate, d_b / nullif(p_b, 0) AS white_nh_rate, p_a, p_b FROM w),
e AS (SELECT *, black_nh_rate / nullif(white_nh_rate, 0) AS ratio FROM s
      WHERE p_a >= 100000 AND p_b >= 100000),
r AS (SELECT *, row_number() OVER (ORDER BY ratio DESC, area_code ASC NULLS LAST) AS rank
      FROM e WHERE ratio IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, area_code, black_nh_rate,
       white_nh_rate, ratio
FROM r WHERE rank <= 20
"""

ANNUAL_CTE = AREA_TIDY_CTE + f""",
annual AS (
    SELECT year, ethnicity, gender, {STRICT_D} AS deaths, {STRICT_P} AS population FROM area_tidy GROUP BY ALL
),
annual_r AS (SELECT *, 1e5 * deaths / nullif(population, 0) AS death_rate FROM annual)"""

ANNUAL_CRUDE_RATES_SQL = "WITH " + ANNUAL_CTE + """
SELECT year, ethnicity, gender, deaths, population, death_rate FROM annual_r
"""

ANNUAL_RATE_RATIO_CHANGES_SQL = "WITH " + ANNUAL_CTE + """,
b AS (SELECT year, death_rate AS base_rate FROM annual_r WHERE ethnicity = 'white_nh' AND gender = 'Female'),
rel AS (
    SELECT a.year, a.ethnicity, a.gender, a.death_rate / nullif(b.base_rate, 0) AS relative_rate
    FROM annual_r a LEFT JOIN b ON a.year IS NOT DISTINCT FROM b.year
)
SELECT r.year, r.ethnicity, r.gender, r.relative_rate AS relative_rate,
       (r.relative_rate - p.relative_rate) AS change
FROM rel r LEFT JOIN rel p
  ON p.year = r.year - 1 AND p.ethnicity IS NOT DISTINCT FROM r.ethnicity AND p.gender IS NOT DISTINCT FROM r.gender
"""

RATE_TREND_SLOPES_SQL = "WITH " + ANNUAL_CTE + """,
pts AS (
    SELECT ethnicity, gender,
           CASE WHEN year IS NOT NULL AND death_rate > 0 THEN ln(death_rate) END AS y,
           CASE WHEN year IS NOT NULL AND death_rate > 0 THEN CAST(year AS DOUBLE) END AS x
    FROM annual_r
),
g AS (SELECT ethnicity, gender, count(y)::BIGINT AS n_years, regr_slope(y, x) AS s FROM pts GROUP BY ALL)
SELECT ethnicity, gender, n_years, (CASE WHEN n_years >= 2 THEN s END) AS slope,
       (exp(CASE WHEN n_years >= 2 THEN s END) - 1) AS annual_change
FROM g
"""

CAUSE_TREND_BY_YEAR_SQL = "WITH " + AREA_TIDY_CTE + f""",
st AS (SELECT area_code, year, ethnicity, gender, age, max(population) AS population FROM area_tidy GROUP BY ALL),
yp AS (SELECT year, {STRICT_P} AS population FROM st GROUP BY year),
yd AS (SELECT year, icd_code, {STRICT_D} AS deaths FROM area_tidy GROUP BY ALL)
SELECT yd.year, yd.icd_code, yd.deaths, yp.population,
       (1e5 * yd.deaths / nullif(yp.population, 0)) AS death_rate
FROM yd LEFT JOIN yp ON yd.year IS NOT DISTINCT FROM yp.year
"""

ASR_CTE = TIDY_CTE + f""",
st AS (SELECT ethnicity, gender, age, {STRICT_D} AS deaths, {STRICT_P} AS population FROM tidy GROUP BY ALL),
r AS (SELECT *, deaths / nullif(population, 0) AS rate FROM st),
m AS (
    SELECT r.ethnicity, r.gender,
           CASE WHEN count(s.weight * r.rate) = count(*) THEN sum(s.weight * r.rate) END AS weighted,
           count(*) AS n_ages
    FROM r JOIN standard_population s ON r.age = s.age GROUP BY ALL
),
grp AS (SELECT DISTINCT ethnicity, gender FROM st),
asr AS (
    SELECT g.ethnicity, g.gender,
           1e5 * (CASE WHEN m.n_ages IS NULL THEN 0.0 ELSE m.weighted END)
               / (SELECT sum(weight)::DOUBLE FROM standard_population) AS asr,
           coalesce(m.n_ages, 0)::BIGINT AS n_ages
    FROM grp g LEFT JOIN m ON g.ethnicity IS NOT DISTINCT FROM m.ethnicity AND g.gender IS NOT DISTINCT FROM m.gender
)"""

AGE_STANDARDIZED_RATES_SQL = "WITH " + ASR_CTE + """
SELECT ethnicity, gender, asr, n_ages FROM asr
"""

AGE_STANDARDIZED_RATE_RATIOS_SQL = "WITH " + ASR_CTE + """,
b AS (SELECT (SELECT asr FROM asr WHERE ethnicity = 'white_nh' AND gender = 'Female') AS base),
rel AS (
    SELECT a.ethnicity, a.gender, a.asr, a.asr / nullif(b.base, 0) AS relative_asr,
           coalesce(a.ethnicity, 'NA') || '_' || coalesce(a.gender, 'NA') AS eth_gender
    FROM asr a, b
)
SELECT ethnicity, gender, asr, relative_asr, eth_gender,
       CAST(row_number() OVER (ORDER BY relative_asr ASC NULLS LAST, eth_gender ASC NULLS LAST) AS INTEGER) AS rank
FROM rel
"""

CAUSE_SPECIFIC_ASR_SQL = "WITH " + TIDY_CTE + f""",
st AS (SELECT ethnicity, gender, icd_code, age, {STRICT_D} AS deaths, {STRICT_P} AS population FROM tidy GROUP BY ALL),
r AS (SELECT *, deaths / nullif(population, 0) AS rate FROM st),
m AS (
    SELECT r.ethnicity, r.gender, r.icd_code,
           CASE WHEN count(s.weight * r.rate) = count(*) THEN sum(s.weight * r.rate) END AS weighted,
           count(*) AS n_ages
    FROM r JOIN standard_population s ON r.age = s.age GROUP BY ALL
),
grp AS (SELECT DISTINCT ethnicity, gender, icd_code FROM st)
SELECT g.ethnicity, g.gender, g.icd_code,
       (1e5 * (CASE WHEN m.n_ages IS NULL THEN 0.0 ELSE m.weighted END)
             / (SELECT sum(weight)::DOUBLE FROM standard_population)) AS asr,
       coalesce(m.n_ages, 0)::BIGINT AS n_ages
FROM grp g LEFT JOIN m ON g.ethnicity IS NOT DISTINCT FROM m.ethnicity AND g.gender IS NOT DISTINCT FROM m.gender
                      AND g.icd_code IS NOT DISTINCT FROM m.icd_code
"""

STANDARDIZED_MORTALITY_RATIOS_SQL = "WITH " + AREA_TIDY_CTE + f""",
cells AS (SELECT area_code, ethnicity, gender, age, {STRICT_D} AS deaths, {STRICT_P} AS population
          FROM area_tidy GROUP BY ALL),
std AS (SELECT gender, age, ({STRICT_D}) / nullif({STRICT_P}, 0) AS std_rate FROM cells GROUP BY ALL),
j AS (SELECT c.*, s.std_rate FROM cells c LEFT JOIN std s
      ON c.gender IS NOT DISTINCT FROM s.gender AND c.age IS NOT DISTINCT FROM s.age),
o AS (SELECT area_code, ethnicity, {STRICT_D} AS observed,
             CASE WHEN count(population * std_rate) = count(*) THEN sum(population * std_rate) END AS expected
      FROM j GROUP BY ALL)
SELECT area_code, ethnicity, observed, expected, (observed / nullif(expected, 0)) AS smr
FROM o
"""

EXCESS_DEATHS_VS_BASELINE_SQL = "WITH " + TIDY_CTE + f""",
st AS (SELECT ethnicity, gender, age, {STRICT_D} AS deaths, {STRICT_P} AS population FROM tidy GROUP BY ALL),
r AS (SELECT *, deaths / nullif(population, 0) AS rate FROM st),
b AS (SELECT age, rate AS base_rate FROM r WHERE ethnicity = 'white_nh' AND gender = 'Female'),
j AS (SELECT r.*, b.base_rate FROM r LEFT JOIN b ON r.age IS NOT DISTINCT FROM b.age),
g AS (
    SELECT ethnicity, gender,
           count(*) FILTER (WHERE base_rate IS NOT NULL) AS n,
           count(deaths) FILTER (WHERE base_rate IS NOT NULL) AS nd,
           sum(deaths) FILTER (WHERE base_rate IS NOT NULL) AS sd,
           count(population * base_rate) FILTER (WHERE base_rate IS NOT NULL) AS ne,
           sum(population * base_rate) FILTER (WHERE base_rate IS NOT NULL) AS se
    FROM j GROUP BY ALL
),
o AS (
    SELECT ethnicity, gender,
           CASE WHEN n = 0 THEN 0.0 WHEN nd = n THEN sd END::DOUBLE AS observed,
           CASE WHEN n = 0 THEN 0.0 WHEN ne = n THEN se END::DOUBLE AS expected,
           n::BIGINT AS n_ages
    FROM g
)
SELECT ethnicity, gender, observed, expected, (observed - expected) AS excess,
       (observed / nullif(expected, 0)) AS ratio, n_ages
FROM o
"""

EMPIRICAL_BAYES_AREA_RATES_SQL = "WITH " + AREA_TIDY_CTE + f""",
pa AS (SELECT area_code, {STRICT_D} AS deaths, {STRICT_P} AS population FROM area_tidy GROUP BY area_code),
ok AS (SELECT *, deaths / population AS crude_rate FROM pa
       WHERE deaths IS NOT NULL AND population IS NOT NULL AND population <> 0),
m AS (SELECT sum(deaths) / sum(population) AS m, avg(population) AS pbar FROM ok),
s AS (SELECT sum(population * pow(crude_rate - (SELECT m FROM m), 2)) / sum(population) AS s2 FROM ok),
a AS (SELECT greatest(0.0, s2 - (SELECT m FROM m) / (SELECT pbar FROM m)) AS a FROM s)
SELECT ok.area_code, ok.deaths, ok.population, ok.crude_rate AS crude_rate,
       (CASE WHEN a.a = 0 AND m.m = 0 THEN m.m
                  ELSE m.m + a.a / (a.a + m.m / ok.population) * (ok.crude_rate - m.m) END) AS smoothed_rate
FROM ok, m, a
"""

LIFE_TABLE_CTE = AREA_TIDY_CTE + """,
counted AS (
    SELECT * FROM area_tidy
    WHERE ethnicity IS NOT NULL AND gender IS NOT NULL AND deaths IS NOT NULL AND age BETWEEN 0 AND 100
),
by_stratum AS (
    SELECT area_code, year, ethnicity, gender, age, sum(deaths) AS deaths, max(population) AS population
    FROM counted GROUP BY ALL
),
ages AS (
    SELECT g.ethnicity, g.gender, CAST(a.age AS INTEGER) AS age,
           coalesce(sum(s.deaths), 0)::DOUBLE AS deaths, coalesce(sum(s.population), 0)::DOUBLE AS population
    FROM (SELECT DISTINCT ethnicity, gender FROM counted) g CROSS JOIN range(101) a(age)
    LEFT JOIN by_stratum s ON s.ethnicity = g.ethnicity AND s.gender = g.gender AND s.age = a.age
    GROUP BY ALL
),
m AS (SELECT *, coalesce(deaths / nullif(population, 0), 0) AS m FROM ages),
q AS (SELECT *, CASE WHEN age = 100 THEN 1 ELSE least(1, m / (1 + m / 2)) END::DOUBLE AS q FROM m),
l AS (
    SELECT *, 1e5 * coalesce(product(1 - q) OVER (PARTITION BY ethnicity, gender ORDER BY age
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS l FROM q
),
lived AS (
    SELECT *, CASE WHEN age = 100 THEN l / nullif(m, 0)
                   ELSE (l + lead(l) OVER (PARTITION BY ethnicity, gender ORDER BY age)) / 2 END AS years FROM l
),
life AS (
    SELECT ethnicity, gender, age, deaths, population, m AS death_rate, q AS death_probability, l AS survivors,
           CASE WHEN max(CASE WHEN age = 100 THEN m END) OVER (PARTITION BY ethnicity, gender) > 0 THEN
               sum(years) OVER (PARTITION BY ethnicity, gender ORDER BY age
                                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / nullif(l, 0) END AS life_expectancy
    FROM lived
)"""

LIFE_TABLES_SQL = "WITH " + LIFE_TABLE_CTE + " SELECT * FROM life"

LIFE_EXPECTANCY_GAP_BY_CAUSE_SQL = "WITH " + LIFE_TABLE_CTE + """,
pair AS (
    SELECT w.gender, w.age, w.survivors / 1e5 * (b.life_expectancy - w.life_expectancy) AS g,
           w.death_rate AS m1, b.death_rate AS m2, w.population AS p1, b.population AS p2
    FROM life w JOIN life b ON w.gender = b.gender AND w.age = b.age
    WHERE w.ethnicity = 'white_nh' AND b.ethnicity = 'black_nh'
),
d AS (SELECT x.*, x.g - CASE WHEN x.age = 100 THEN 0 ELSE y.g END AS d
      FROM pair x LEFT JOIN pair y ON x.gender = y.gender AND y.age = x.age + 1),
c AS (
    SELECT gender, age, icd_code, sum(deaths) FILTER (ethnicity = 'white_nh') AS d1,
           sum(deaths) FILTER (ethnicity = 'black_nh') AS d2
    FROM counted WHERE ethnicity IN ('white_nh', 'black_nh') GROUP BY ALL
)
SELECT c.gender, c.age, c.icd_code,
       CASE WHEN m1 = m2 THEN d * 0
            ELSE d * (coalesce(d2 / nullif(p2, 0), 0) - coalesce(d1 / nullif(p1, 0), 0)) / (m2 - m1) END AS years
FROM c JOIN d ON c.gender = d.gender AND c.age = d.age
"""

CRUDE_RATE_GAP_DECOMPOSITION_SQL = "WITH " + LIFE_TABLE_CTE + """,
s AS (SELECT *, population / nullif(sum(population) OVER (PARTITION BY ethnicity, gender), 0) AS s FROM life),
b AS (SELECT * FROM s WHERE ethnicity = 'white_nh' AND gender = 'Female'),
j AS (
    SELECT s.ethnicity, s.gender, s.s, b.s AS s0,
           CASE WHEN s.population = 0 THEN coalesce(b.death_rate, 0) ELSE s.death_rate END AS r,
           CASE WHEN b.population = 0 THEN s.death_rate ELSE b.death_rate END AS r0
    FROM s LEFT JOIN b ON s.age = b.age
    WHERE NOT (s.ethnicity = 'white_nh' AND s.gender = 'Female')
)
SELECT ethnicity, gender, 1e5 * sum(s * r) AS crude_rate, 1e5 * sum(s * r) - 1e5 * sum(s0 * r0) AS gap,
       1e5 * sum((s - s0) * (r + r0) / 2) AS structure_part, 1e5 * sum((r - r0) * (s + s0) / 2) AS rate_part
FROM j GROUP BY ethnicity, gender
"""

_PEOPLE = ["year", "state_code", "ethnicity", "gender", "age_band"]
_NAMES = "concat_ws(',', " + ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in _PEOPLE)

MORTALITY_CUBE_SQL = "WITH " + AREA_TIDY_CTE + f""",
placed AS (
    SELECT t.*, a.state_code, least(floor(age / 10), 9)::INTEGER AS age_band
    FROM area_tidy t LEFT JOIN areas a ON t.area_code = a.area_code
),
d AS (
    SELECT {_NAMES}) AS people_by, {_NAMES}, CASE WHEN grouping(icd_code) = 0 THEN 'icd_code' END) AS grouped_by,
           {", ".join(_PEOPLE)}, icd_code, {STRICT_D} AS deaths
    FROM placed GROUP BY CUBE ({", ".join(_PEOPLE)}, icd_code)
),
strata AS (
    SELECT area_code, age, {", ".join(_PEOPLE)}, max(population) AS population FROM placed GROUP BY ALL
),
p AS (
    SELECT {_NAMES}) AS people_by, {", ".join(_PEOPLE)}, sum(population) AS population
    FROM strata GROUP BY CUBE ({", ".join(_PEOPLE)})
)
SELECT grouped_by, {", ".join("d." + c for c in _PEOPLE)}, icd_code, deaths, population,
       1e5 * deaths / nullif(population, 0) AS death_rate
FROM d LEFT JOIN p ON d.people_by = p.people_by
 AND {" AND ".join(f"d.{c} IS NOT DISTINCT FROM p.{c}" for c in _PEOPLE)}
"""
