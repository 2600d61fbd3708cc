"""Reference SQL (DuckDB dialect) for the catalog's runs, used to test them.

Each constant states, over the register tables registered as views under their
own names, what one catalog run returns. The formulation is deliberately
independent of the Spark code: months come from a calendar join rather than
ordinal sequences, dates are parsed by splitting rather than one regex, and
first hits are found by a nested minimum. Runs that store tables are stated by
the rows they end with.
"""

from __future__ import annotations

S, E = 201901, 202012          # standard period
HS = 201801                    # start of the period with a year of history
QS, QE = 202010, 202012        # the quarter of the balance steps

OPERATING = "영업/정상"
UNCLASSIFIED = "미분류"
NO_RESULT = "검색결과가 없습니다."
TOO_MANY = "검색결과가 많습니다."

KEY = "licence_no, authority_code, service_id"
CATS = "cat_major, cat_mid, cat_minor"


def _month(c: str) -> str:
    digits = f"ltrim(split_part({c}, '.', 1), '0')"
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]+([.][0-9]+)?') AND length({digits}) = 8 "
            f"THEN CAST(left({digits}, 6) AS INTEGER) END)")


def _eight(c: str) -> str:
    digits = f"ltrim(split_part({c}, '.', 1), '0')"
    return f"coalesce(regexp_full_match({c}, '[0-9]+([.][0-9]+)?') AND length({digits}) = 8, false)"


LATEST_CTE = f"""latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY {KEY}
                           ORDER BY updated_at DESC NULLS LAST, registered_at DESC NULLS LAST) AS rk
    FROM licence_versions) WHERE rk = 1)"""


def _months_select(documented: bool, p: str = "") -> str:
    reopen = (_month(f"{p}reopen") if documented
              else f"(CASE WHEN {_eight(f'{p}reopen')} THEN {_month(f'{p}susp_end')} END)")
    return (f"{_month(f'{p}permit')} AS permit_ym, {_month(f'{p}cancel')} AS cancel_ym, "
            f"{_month(f'{p}closed')} AS closed_ym, {_month(f'{p}susp_start')} AS susp_start_ym, "
            f"{_month(f'{p}susp_end')} AS susp_end_ym, {reopen} AS reopen_ym")


def _classified_cte(documented: bool) -> str:
    return f"""classified AS (
  SELECT l.licence_no, l.authority_code, l.service_id, c.cat_major, l.cat_mid,
         coalesce(l.cat_minor, '{UNCLASSIFIED}') AS cat_minor, l.status, l.road_addr, l.lot_addr,
         {_months_select(documented, "l.")}
  FROM latest l JOIN service_categories c
    ON c.cat_mid = l.cat_mid AND c.cat_minor = coalesce(l.cat_minor, '{UNCLASSIFIED}'))"""


def _intervals_cte(s: int, e: int, documented: bool = False) -> str:
    fallback = ("CASE WHEN susp_end_ym IS NOT NULL AND susp_end_ym >= susp_start_ym THEN susp_end_ym END"
                if documented else "susp_start_ym")
    return f"""{LATEST_CTE},
{_classified_cte(documented)},
iv0 AS (
  SELECT *,
    CASE WHEN permit_ym IS NOT NULL AND permit_ym > {s} THEN permit_ym ELSE {s} END AS first0,
    CASE WHEN susp_start_ym IS NOT NULL AND susp_end_ym IS NULL AND reopen_ym IS NULL THEN susp_start_ym
         WHEN closed_ym IS NOT NULL THEN closed_ym
         WHEN cancel_ym IS NOT NULL THEN cancel_ym
         WHEN status = '{OPERATING}' THEN {e} END AS last0,
    CASE WHEN susp_start_ym IS NOT NULL AND (
           (susp_end_ym IS NOT NULL AND susp_start_ym <= susp_end_ym)
           OR (reopen_ym IS NOT NULL AND susp_start_ym <= reopen_ym)) THEN susp_start_ym END AS gs0
  FROM classified),
intervals AS (
  SELECT {KEY}, {CATS}, road_addr, lot_addr, first0 AS first_ym, least(last0, {e}) AS last_ym,
         gs0 AS gap_start_ym,
         CASE WHEN gs0 IS NULL THEN NULL
              WHEN reopen_ym IS NOT NULL AND reopen_ym >= susp_start_ym THEN reopen_ym
              ELSE {fallback} END AS gap_end_ym
  FROM iv0 WHERE last0 IS NOT NULL AND first0 <= least(last0, {e})),
trimmed AS (
  SELECT {KEY}, {CATS}, trim(road_addr, ' ') AS road_addr, trim(lot_addr, ' ') AS lot_addr,
         first_ym, last_ym, gap_start_ym, gap_end_ym FROM intervals)"""


def _calendar_cte(s: int, e: int) -> str:
    return f"""cal AS (
  SELECT ym FROM (SELECT (o // 12) * 100 + o % 12 + 1 AS ym
                  FROM range({(s // 100) * 12 + s % 100 - 1}, {(e // 100) * 12 + e % 100}) t(o)))"""


def _valid(c: str) -> str:
    return f"({c} % 100 BETWEEN 1 AND 12)"


def _expand(src: str, cols: str) -> str:
    return f"""SELECT {cols}, cal.ym FROM {src} JOIN cal ON cal.ym BETWEEN first_ym AND last_ym
  WHERE {_valid('first_ym')} AND {_valid('last_ym')}
    AND (gap_start_ym IS NULL OR gap_end_ym IS NULL OR ({_valid('gap_start_ym')} AND {_valid('gap_end_ym')}))
    AND NOT (gap_start_ym IS NOT NULL AND gap_end_ym IS NOT NULL AND cal.ym BETWEEN gap_start_ym AND gap_end_ym)"""


ACCEPTED_CTE = f"""per_addr AS (
  SELECT addr, count(position) AS hits, max(page_total) AS pages,
         bool_or(coalesce(alert IN ('{NO_RESULT}', '{TOO_MANY}'), false)) AS bad,
         min(position) AS first_pos
  FROM lookup_hits GROUP BY addr),
first_code AS (
  SELECT h.addr, min(h.district_code) AS code
  FROM lookup_hits h JOIN per_addr p ON p.addr = h.addr AND h.position = p.first_pos
  GROUP BY h.addr),
accepted AS (
  SELECT p.addr, CASE WHEN p.pages IS NULL OR p.pages = 0 OR p.hits = 0 OR p.bad THEN NULL
                      ELSE nullif(f.code, '') END AS district_code
  FROM per_addr p LEFT JOIN first_code f ON f.addr = p.addr)"""

UNCACHED_CTE = """run_addr AS (
  SELECT DISTINCT a AS addr FROM (SELECT road_addr AS a FROM trimmed UNION ALL SELECT lot_addr FROM trimmed)
  WHERE a IS NOT NULL),
uncached AS (SELECT addr FROM run_addr WHERE addr NOT IN (SELECT addr FROM address_cache))"""

CLEAN_CTE = """cleaned AS (
  SELECT addr, regexp_replace(regexp_replace(regexp_replace(addr, '[(][^)]*[)]', '', 'g'),
                                             '[0-9]층', '', 'g'),
                              '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS clean
  FROM uncached)"""

GAZETTEER_CTE = """gz AS (
  SELECT DISTINCT list_filter(regexp_split_to_array(prefix, '[\\s\\x{3000}\\x{a0}\\x{85}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{0b}]+'), lambda x: x <> '') AS toks,
         district_code FROM gazetteer),
addr_toks AS (
  SELECT addr, list_filter(regexp_split_to_array(clean, '[\\s\\x{3000}\\x{a0}\\x{85}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{0b}]+'), lambda x: x <> '') AS toks
  FROM cleaned),
gmatch AS (
  SELECT a.addr, len(g.toks) AS k, g.district_code
  FROM addr_toks a JOIN gz g ON len(g.toks) > 0 AND len(g.toks) <= len(a.toks)
                              AND a.toks[1:len(g.toks)] = g.toks),
gbest AS (
  SELECT addr, CASE WHEN count(DISTINCT district_code) = 1 THEN min(district_code) END AS district_code
  FROM gmatch m WHERE k = (SELECT max(k) FROM gmatch m2 WHERE m2.addr = m.addr) GROUP BY addr),
gresolved AS (SELECT c.addr, b.district_code FROM cleaned c LEFT JOIN gbest b ON b.addr = c.addr)"""

REFRESHED_CTE = f"""{ACCEPTED_CTE},
{UNCACHED_CTE},
cache_after AS (
  SELECT addr, district_code FROM address_cache
  UNION ALL
  SELECT u.addr, a.district_code FROM uncached u LEFT JOIN accepted a ON a.addr = u.addr)"""

ATTACHED_CTE = f"""attached AS (
  SELECT t.licence_no, t.authority_code, t.service_id, t.cat_major, t.cat_mid, t.cat_minor,
         t.first_ym, t.last_ym, t.gap_start_ym, t.gap_end_ym,
         coalesce(r.district_code, l.district_code) AS district_code
  FROM trimmed t LEFT JOIN cache_after r ON r.addr = t.road_addr
                 LEFT JOIN cache_after l ON l.addr = t.lot_addr
  WHERE coalesce(r.district_code, l.district_code) IS NOT NULL)"""


def _counts_ctes(s: int, e: int, documented: bool = False) -> str:
    return f"""{_intervals_cte(s, e, documented)},
{REFRESHED_CTE},
{ATTACHED_CTE},
{_calendar_cte(s, e)},
detail AS ({_expand('attached', f'{CATS}, {KEY}, district_code')}),
counts AS (SELECT ym, {CATS}, district_code, count(*) AS establishments FROM detail
           GROUP BY ym, {CATS}, district_code)"""


def _wage_cte(s: int, e: int) -> str:
    return f"""pension AS (
  SELECT *, CASE province_code || local_code
              WHEN '28170' THEN '28177' WHEN '41195' THEN '41190' WHEN '41197' THEN '41190'
              WHEN '41199' THEN '41190' WHEN '41592' THEN '41590'
              ELSE province_code || local_code END AS district_code
  FROM pension_workplaces),
active AS (SELECT row_id, ym, district_code, amount, members FROM pension
           WHERE status = '1' AND members IS NOT NULL AND members <> 0 AND ym BETWEEN {s} AND {e}),
salary AS (SELECT row_id, ym, district_code, CAST(amount AS DOUBLE) / members * 100 / 9 AS salary, members
           FROM active),
wages AS (SELECT ym, district_code, avg(salary) AS mean_salary, CAST(sum(members) AS BIGINT) AS workers
          FROM salary GROUP BY ym, district_code)"""


def _residents_cte(s: int, e: int) -> str:
    return f"""residents AS (
  SELECT ym, CASE left(admin_code, 5) WHEN '28170' THEN '28177' ELSE left(admin_code, 5) END AS district_code,
         residents
  FROM resident_register WHERE subdistrict_name IS NULL AND ym BETWEEN {s} AND {e})"""


def _potential_cte(s: int, e: int) -> str:
    return f"""potential AS (
  SELECT DISTINCT ym, area_code AS district_code, coalesce(potential, 0.0) AS potential
  FROM potential_index WHERE length(area_code) = 5 AND ym BETWEEN {s} AND {e})"""


def _grid_cte(s: int, e: int) -> str:
    return f"""{_calendar_cte(s, e)},
grid AS (SELECT cal.ym, d.province_code, d.district_code, d.province_name, d.district_name
         FROM district_codes d, cal)"""


def _scaled(raw: str, name: str) -> str:
    return f"round({raw} / nullif(b.baseline, 0) * 100, 2)"


LATEST_LICENCE_VERSIONS = f"WITH {LATEST_CTE} SELECT * FROM latest"

NORMALIZE_LICENCE_DATES = f"SELECT {KEY}, {_months_select(False)} FROM licence_versions"

CLASSIFY_LICENCES = (f"WITH {LATEST_CTE}, {_classified_cte(False)} "
                     f"SELECT {KEY}, {CATS}, status, road_addr, lot_addr FROM classified")

LICENCE_OPERATING_INTERVALS = f"""WITH {_intervals_cte(S, E)}
SELECT {KEY}, {CATS}, road_addr, lot_addr, first_ym, last_ym, gap_start_ym, gap_end_ym FROM intervals"""

LICENCE_OPERATING_INTERVALS_DOCUMENTED = f"""WITH {_intervals_cte(S, E, True)}
SELECT {KEY}, {CATS}, road_addr, lot_addr, first_ym, last_ym, gap_start_ym, gap_end_ym FROM intervals"""

EXPAND_ACTIVE_MONTHS = f"""WITH {_intervals_cte(S, E)}, {_calendar_cte(S, E)}
{_expand('intervals', f'{KEY}, {CATS}')}"""

TRIM_ADDRESSES = f"WITH {_intervals_cte(S, E)} SELECT * FROM trimmed"

UNCACHED_ADDRESSES = f"WITH {_intervals_cte(S, E)}, {UNCACHED_CTE} SELECT addr FROM uncached"

CLEAN_ADDRESSES = f"WITH {_intervals_cte(S, E)}, {UNCACHED_CTE}, {CLEAN_CTE} SELECT addr, clean FROM cleaned"

ACCEPT_LOOKUP_RESULTS = f"WITH {ACCEPTED_CTE} SELECT addr, district_code FROM accepted"

RESOLVE_ADDRESSES_GAZETTEER = f"""WITH {_intervals_cte(S, E)}, {UNCACHED_CTE}, {CLEAN_CTE}, {GAZETTEER_CTE}
SELECT addr, district_code FROM gresolved"""

REFRESH_ADDRESS_CACHE = f"WITH {_intervals_cte(S, E)}, {REFRESHED_CTE} SELECT addr, district_code FROM cache_after"

REFRESH_ADDRESS_CACHE_GAZETTEER = f"""WITH {_intervals_cte(S, E)}, {UNCACHED_CTE}, {CLEAN_CTE}, {GAZETTEER_CTE}
SELECT addr, district_code FROM address_cache UNION ALL SELECT addr, district_code FROM gresolved"""

ATTACH_DISTRICT = f"WITH {_intervals_cte(S, E)}, {REFRESHED_CTE}, {ATTACHED_CTE} SELECT * FROM attached"

LICENCES_WITHOUT_DISTRICT = f"""WITH {_intervals_cte(S, E)}, {REFRESHED_CTE},
known AS (SELECT DISTINCT addr FROM cache_after WHERE district_code IS NOT NULL),
unresolved AS (
  SELECT * FROM trimmed t
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.addr = t.road_addr)
    AND NOT EXISTS (SELECT 1 FROM known k WHERE k.addr = t.lot_addr))
SELECT authority_code, count(*) AS unresolved,
       count(DISTINCT (licence_no, authority_code, service_id)) AS licences,
       count(*) FILTER (WHERE road_addr IS NULL AND lot_addr IS NULL) AS missing_both
FROM unresolved GROUP BY authority_code"""

ESTABLISHMENT_MONTH_DETAIL = f"WITH {_counts_ctes(S, E)} SELECT {CATS}, {KEY}, district_code, ym FROM detail"

ESTABLISHMENT_COUNTS = f"WITH {_counts_ctes(S, E)} SELECT * FROM counts"

ESTABLISHMENT_COUNTS_DOCUMENTED = f"WITH {_counts_ctes(S, E, True)} SELECT * FROM counts"

ACTIVE_LICENCES_APPROX = f"""WITH {_counts_ctes(S, E)}
SELECT ym, district_code, CAST(count(DISTINCT (licence_no, authority_code, service_id)) AS DOUBLE) AS approx_licences
FROM detail GROUP BY ym, district_code"""

REMAP_DISTRICT_CODES = f"WITH {_wage_cte(S, E)} SELECT row_id, ym, district_code FROM pension"

DISTRICT_RESIDENTS = f"WITH {_residents_cte(S, E)} SELECT * FROM residents"

ACTIVE_WORKPLACES = f"WITH {_wage_cte(S, E)} SELECT * FROM active"

IMPLIED_SALARY = f"WITH {_wage_cte(S, E)} SELECT * FROM salary"

WAGE_AND_WORKFORCE = f"WITH {_wage_cte(S, E)} SELECT * FROM wages"

POTENTIAL_POPULATION = f"WITH {_potential_cte(S, E)} SELECT * FROM potential"

def _merge_populations_cte(s: int, e: int) -> str:
    return f"""{_wage_cte(s, e)}, {_residents_cte(s, e)}, {_potential_cte(s, e)},
pop_keys AS (SELECT ym, district_code FROM wages UNION SELECT ym, district_code FROM residents
             UNION SELECT ym, district_code FROM potential),
merged AS (
  SELECT k.ym, k.district_code, coalesce(w.workers, 0) AS workers, coalesce(r.residents, 0) AS residents,
         coalesce(p.potential, 0.0) AS potential,
         coalesce(w.workers, 0) + coalesce(r.residents, 0) + coalesce(p.potential, 0.0) AS catchment
  FROM pop_keys k
  LEFT JOIN wages w ON w.ym = k.ym AND w.district_code IS NOT DISTINCT FROM k.district_code
  LEFT JOIN residents r ON r.ym = k.ym AND r.district_code = k.district_code
  LEFT JOIN potential p ON p.ym = k.ym AND p.district_code = k.district_code)"""


_MERGE_POPULATIONS_CTE = _merge_populations_cte(S, E)

MERGE_POPULATIONS = f"WITH {_MERGE_POPULATIONS_CTE} SELECT * FROM merged"

DISTRICT_TOTALS = f"""WITH {_counts_ctes(S, E)}
SELECT ym, district_code, CAST(sum(establishments) AS BIGINT) AS establishments FROM counts GROUP BY ym, district_code"""

CATEGORIES_PRESENT = f"""WITH {_counts_ctes(HS, E)}
SELECT ym, district_code, count(*) AS categories FROM counts GROUP BY ym, district_code"""

YEAR_OVER_YEAR = f"""WITH {_counts_ctes(HS, E)},
present AS (SELECT ym, district_code, count(*) AS categories FROM counts GROUP BY ym, district_code),
keys AS (SELECT ym, district_code FROM present WHERE ym BETWEEN {S} AND {E}
         UNION SELECT ym + 100, district_code FROM present WHERE ym + 100 BETWEEN {S} AND {E})
SELECT k.ym, k.district_code, n.categories AS now, p.categories AS prior,
       CASE WHEN n.categories IS NULL THEN NULL
            WHEN p.categories IS NULL OR p.categories = 0 THEN CAST(n.categories AS DOUBLE)
            ELSE (n.categories - p.categories) / CAST(p.categories AS DOUBLE) END AS change
FROM keys k LEFT JOIN present n ON n.ym = k.ym AND n.district_code = k.district_code
            LEFT JOIN present p ON p.ym = k.ym - 100 AND p.district_code = k.district_code"""

def _activity_cte(s: int, e: int) -> str:
    return f"""{_counts_ctes(s, e)}, {_wage_cte(s, e)}, {_residents_cte(s, e)},
totals AS (SELECT ym, district_code, CAST(sum(establishments) AS BIGINT) AS establishments FROM counts
           GROUP BY ym, district_code),
act_keys AS (SELECT ym, district_code FROM totals UNION SELECT ym, district_code FROM residents
             UNION SELECT ym, district_code FROM wages),
act AS (
  SELECT k.ym, k.district_code, coalesce(t.establishments, 0) AS establishments,
         coalesce(r.residents, 0) AS residents, coalesce(w.workers, 0) AS workers
  FROM act_keys k
  LEFT JOIN totals t ON t.ym = k.ym AND t.district_code = k.district_code
  LEFT JOIN residents r ON r.ym = k.ym AND r.district_code = k.district_code
  LEFT JOIN wages w ON w.ym = k.ym AND w.district_code IS NOT DISTINCT FROM k.district_code),
dgrid AS (SELECT cal.ym, d.province_code, d.district_code, d.province_name, d.district_name
          FROM district_codes d, cal),
ratio AS (
  SELECT g.*, (coalesce(a.residents, 0) + coalesce(a.workers, 0)) / CAST(coalesce(a.establishments, 0) + 1 AS DOUBLE)
         AS ratio
  FROM dgrid g LEFT JOIN act a ON a.ym = g.ym AND a.district_code = g.district_code),
deviation AS (SELECT *, ratio - avg(ratio) OVER (PARTITION BY ym) AS deviation FROM ratio)"""


_ACTIVITY_CTE = _activity_cte(S, E)

MERGE_ACTIVITY_INPUTS = f"WITH {_ACTIVITY_CTE} SELECT * FROM act"

DEVIATION_FROM_MEAN = f"WITH {_ACTIVITY_CTE} SELECT ym, district_code, ratio, deviation FROM deviation"

DENSIFY_DISTRICT_MONTH = f"""WITH {_wage_cte(S, E)}, {_grid_cte(S, E)}
SELECT g.ym, g.province_code, g.district_code, g.province_name, g.district_name,
       coalesce(w.mean_salary, 0.0) AS mean_salary
FROM grid g LEFT JOIN wages w ON w.ym = g.ym AND w.district_code = g.district_code"""


def _category_grid(s: int, e: int, with_counts_cte: str) -> str:
    return f"""WITH {with_counts_cte},
cgrid AS (
  SELECT cal.ym, d.province_code, d.district_code, d.province_name, d.district_name, c.cat_major, c.cat_mid,
         c.cat_minor
  FROM district_codes d, service_categories c, cal),
dense AS (
  SELECT g.*, coalesce(n.establishments, 0) AS establishments
  FROM cgrid g LEFT JOIN counts n ON n.ym = g.ym AND n.district_code = g.district_code
    AND n.cat_major = g.cat_major AND n.cat_mid = g.cat_mid AND n.cat_minor = g.cat_minor)"""


DENSIFY_CATEGORY_MONTH = _category_grid(S, E, _counts_ctes(S, E)) + "\nSELECT * FROM dense"

DENSIFY_CATEGORY_QUARTER = (_category_grid(QS, QE, _counts_ctes(QS, QE))
                            + f"""\nSELECT ym, ym // 100 AS year, (ym % 100 - 1) // 3 + 1 AS quarter, province_code,
       district_code, province_name, district_name, {CATS}, establishments FROM dense""")

SANITIZE_LABELS = (_category_grid(S, E, _counts_ctes(S, E))
                   + "\nSELECT ym, district_code, cat_major, cat_mid, replace(cat_minor, ',', '/') AS cat_minor, "
                     "establishments FROM dense")

COUNT_PER_AREA = f"""WITH {_counts_ctes(S, E)}
SELECT n.ym, n.cat_major, n.cat_mid, n.cat_minor, n.district_code,
       CASE WHEN trunc(a.area) = 0 THEN NULL ELSE n.establishments / trunc(a.area) END AS density
FROM counts n JOIN district_areas a ON a.district_code = n.district_code"""

BASELINE_LOOKUP = "SELECT baseline FROM index_baselines WHERE index_name = 'TB_TS_RBAI'"

SCALE_TO_BASELINE = f"""WITH {_ACTIVITY_CTE}
SELECT d.ym, d.district_code, round(d.deviation, 10) AS raw,
       round(round(d.deviation, 10) / nullif(b.baseline, 0) * 100, 2) AS scaled
FROM deviation d JOIN index_baselines b ON b.index_name = 'TB_TS_RBAI'"""

VALIDATE_LICENCE_DATES = f"""SELECT {KEY}, col AS "column", val AS value FROM (
  {' UNION ALL '.join(f"SELECT {KEY}, '{c}' AS col, {c} AS val FROM licence_versions"
                      for c in ('permit', 'cancel', 'closed', 'susp_start', 'susp_end', 'reopen'))})
WHERE val IS NOT NULL AND NOT coalesce({_month('val')} % 100 BETWEEN 1 AND 12, false)"""

VALIDATE_PENSION_ROWS = f"""WITH {_wage_cte(S, E)}
SELECT row_id, CASE
    WHEN province_code IS NULL OR local_code IS NULL THEN 'no_district'
    WHEN district_code NOT IN (SELECT district_code FROM district_codes) THEN 'unknown_district'
    WHEN members IS NULL THEN 'members_missing'
    WHEN members = 0 THEN 'members_zero'
    WHEN members < 0 THEN 'members_negative'
    WHEN amount IS NULL THEN 'amount_missing' END AS reason
FROM pension
WHERE province_code IS NULL OR local_code IS NULL OR district_code NOT IN (SELECT district_code FROM district_codes)
   OR members IS NULL OR members <= 0 OR amount IS NULL"""

CHECK_REFERENCE_TABLES = """
SELECT 'baseline_count' AS "check", t.name AS subject, count(b.index_name) AS count
FROM (VALUES ('TB_TS_RBDI'), ('TB_TS_RBBPI'), ('TB_TS_PPI'), ('TB_TS_RBAI'), ('TB_TS_RBCRI'), ('TB_TS_RBBI')) t(name)
LEFT JOIN index_baselines b ON b.index_name = t.name GROUP BY t.name HAVING count(b.index_name) <> 1
UNION ALL
SELECT DISTINCT 'area_missing', d.district_code, 0 FROM district_codes d
WHERE d.district_code NOT IN (SELECT district_code FROM district_areas)
UNION ALL
SELECT 'area_below_one', district_code, count(*) FILTER (WHERE area < 1) FROM district_areas
GROUP BY district_code HAVING min(area) < 1
UNION ALL
SELECT 'category_repeated', cat_mid || '|' || cat_minor, count(*) FROM service_categories
GROUP BY cat_mid, cat_minor HAVING count(*) > 1"""

LICENCE_CHANGE_FEED_CURRENT_STATE = f"WITH {LATEST_CTE} SELECT DISTINCT * FROM latest"

WAGE_MART_STREAM = f"WITH {_wage_cte(201601, 202112)} SELECT * FROM wages"

ADDRESS_RESOLUTION_STREAM = f"""WITH {ACCEPTED_CTE},
food AS (
  SELECT trim(v.road_addr, ' ') AS road_addr, trim(v.lot_addr, ' ') AS lot_addr
  FROM licence_versions v JOIN service_categories c
    ON c.cat_mid = v.cat_mid AND c.cat_minor = coalesce(v.cat_minor, '{UNCLASSIFIED}')),
contributed AS (
  SELECT DISTINCT a AS addr FROM (SELECT road_addr AS a FROM food UNION ALL SELECT lot_addr FROM food)
  WHERE a IS NOT NULL AND a NOT IN (SELECT addr FROM address_cache))
SELECT addr, district_code FROM address_cache
UNION ALL
SELECT c.addr, a.district_code FROM contributed c LEFT JOIN accepted a ON a.addr = c.addr"""

SCAN_REGISTERS_JDBC = "SELECT * FROM pension_workplaces"

def _round(x: str, places: int) -> str:
    """Half-up rounding of a double's shortest decimal form (as Spark rounds doubles)."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


def _published(source: str, raw: str, table: str, raw_col: str, scaled_col: str, extra: str = "") -> str:
    return f"""SELECT x.ym AS BASE_YM, x.province_code AS CTNP_CODE, x.district_code AS SGGU_CODE,
       x.province_name AS CTNP_NM, x.district_name AS SGGU_NM, {extra}
       {_round(raw, 10)} AS {raw_col},
       {_round(f"{_round(raw, 10)} / nullif(b.baseline, 0) * 100", 2)} AS {scaled_col}
FROM {source} x JOIN index_baselines b ON b.index_name = '{table}'"""


PUBLISH_DENSITY_INDEX = (_category_grid(S, E, _counts_ctes(S, E)) + "\n" + _published(
    "(SELECT d.*, coalesce(CASE WHEN trunc(a.area) <> 0 THEN d.establishments / trunc(a.area) END, 0.0) AS v "
    "FROM dense d LEFT JOIN district_areas a ON a.district_code = d.district_code)",
    "x.v", "TB_TS_RBDI", "RBIZ_TOID_DST_IDEX", "RBIZ_TOID_DST_STDZ_IDEX",
    "x.cat_major AS RBIZ_TOID_LGLS_NM, x.cat_mid AS RBIZ_TOID_MDCL_NM, "
    "replace(x.cat_minor, ',', '/') AS RBIZ_TOID_SMCS_NM,"))

PUBLISH_CATCHMENT_INDEX = f"""WITH {_MERGE_POPULATIONS_CTE}, {_grid_cte(S, E)}
""" + _published("(SELECT g.*, coalesce(m.catchment, 0.0) AS v FROM grid g LEFT JOIN merged m "
                 "ON m.ym = g.ym AND m.district_code = g.district_code)",
                 "x.v", "TB_TS_RBBPI", "RBIZ_TOID_BHD_PUL_IDEX", "RBIZ_TOID_BHD_PUL_STDZ_IDEX")

PUBLISH_PURCHASING_POWER_INDEX = f"""WITH {_wage_cte(S, E)}, {_grid_cte(S, E)}
""" + _published("(SELECT g.*, coalesce(w.mean_salary, 0.0) AS v FROM grid g LEFT JOIN wages w "
                 "ON w.ym = g.ym AND w.district_code = g.district_code)",
                 "x.v", "TB_TS_PPI", "PTT_PURCP_IDEX", "PTT_PURCP_STDZ_IDEX")

PUBLISH_ACTIVITY_INDEX = f"""WITH {_ACTIVITY_CTE}
""" + _published("deviation", "x.deviation", "TB_TS_RBAI", "RBIZ_TOID_ACVT_IDEX", "RBIZ_TOID_ACVT_STDZ_IDEX")


def _change_index(measure: str, count_start: int = HS) -> str:
    return f"""WITH {_counts_ctes(count_start, E)},
present AS (SELECT ym, district_code, {measure} AS v FROM counts GROUP BY ym, district_code),
yoy AS (
  SELECT n.ym, n.district_code,
         CASE WHEN p.v IS NULL OR p.v = 0 THEN CAST(n.v AS DOUBLE)
              ELSE (n.v - p.v) / CAST(p.v AS DOUBLE) END AS change
  FROM present n LEFT JOIN present p ON p.ym = n.ym - 100 AND p.district_code = n.district_code
  WHERE n.ym BETWEEN {S} AND {E}),
grid AS (SELECT cal.ym, d.province_code, d.district_code, d.province_name, d.district_name
         FROM district_codes d, cal WHERE cal.ym BETWEEN {S} AND {E})
""" + _published("(SELECT g.*, coalesce(y.change, 0.0) AS v FROM grid g LEFT JOIN yoy y "
                 "ON y.ym = g.ym AND y.district_code = g.district_code)",
                 "x.v", "TB_TS_RBCRI", "RBIZ_TOID_CHG_RT_IDEX", "RBIZ_TOID_CHG_RT_STDZ_IDEX")


PUBLISH_CHANGE_INDEX = _change_index("count(*)")

CHANGE_INDEX_ESTABLISHMENTS = _change_index("sum(establishments)")

BUILD_COUNT_MART = ESTABLISHMENT_COUNTS

BUILD_RESIDENT_MART = DISTRICT_RESIDENTS

BUILD_WAGE_MART = WAGE_AND_WORKFORCE

BUILD_ALL_MARTS = f"""WITH {_counts_ctes(S, E)}, {_wage_cte(S, E)}, {_residents_cte(S, E)}
SELECT 'count' AS mart, ym, district_code, {CATS}, establishments AS value, CAST(NULL AS DOUBLE) AS mean_salary
FROM counts
UNION ALL
SELECT 'resident', ym, district_code, NULL, NULL, NULL, residents, NULL FROM residents
UNION ALL
SELECT 'wage', ym, district_code, NULL, NULL, NULL, workers, mean_salary FROM wages"""

READ_MART_PERIOD = f"WITH {_counts_ctes(HS, E)} SELECT * FROM counts WHERE ym BETWEEN 201906 AND 202003"

WRITE_MART_REPLACE = (f"SELECT * FROM (WITH {_counts_ctes(201901, 201912)} SELECT * FROM counts WHERE ym < 201906) "
                      f"UNION ALL SELECT * FROM (WITH {_counts_ctes(201906, 202006)} SELECT * FROM counts)")

WRITE_SCORES_APPEND = (f"SELECT * FROM ({PUBLISH_ACTIVITY_INDEX}) UNION ALL SELECT * FROM ({PUBLISH_ACTIVITY_INDEX})")

LICENCE_CHURN_BY_DISTRICT = f"""WITH {_counts_ctes(S, E)},
rows AS (SELECT DISTINCT {KEY}, {CATS}, district_code, ym FROM detail),
nxt AS (SELECT (ym // 100) * 12 + ym % 100 - 1 AS o, * FROM rows),
ev AS (
  SELECT a.district_code, a.ym, 1 AS entries, 0 AS exits FROM nxt a
  WHERE a.ym > {S} AND NOT EXISTS (
    SELECT 1 FROM nxt b WHERE b.o = a.o - 1 AND b.licence_no = a.licence_no AND b.authority_code = a.authority_code
      AND b.service_id = a.service_id AND b.cat_major = a.cat_major AND b.cat_mid = a.cat_mid
      AND b.cat_minor = a.cat_minor AND b.district_code = a.district_code)
  UNION ALL
  SELECT a.district_code, ((a.o + 1) // 12) * 100 + (a.o + 1) % 12 + 1, 0, 1 FROM nxt a
  WHERE a.ym < {E} AND NOT EXISTS (
    SELECT 1 FROM nxt b WHERE b.o = a.o + 1 AND b.licence_no = a.licence_no AND b.authority_code = a.authority_code
      AND b.service_id = a.service_id AND b.cat_major = a.cat_major AND b.cat_mid = a.cat_mid
      AND b.cat_minor = a.cat_minor AND b.district_code = a.district_code))
SELECT ym, district_code, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits,
       CAST(sum(entries) - sum(exits) AS BIGINT) AS net
FROM ev GROUP BY ym, district_code"""

def _half_up_div(a: str, b: str) -> str:
    """Integer a / b rounded half-up (away from zero), b > 0."""
    return f"(sign({a}) * ((2 * abs({a}) + ({b})) // (2 * ({b}))))"


def _hundredths(x: str) -> str:
    """A double rounded half-up to hundredths, as an integer count of hundredths."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) * 100 AS HUGEINT)"


def _as_decimal(h: str) -> str:
    """Integer hundredths as decimal(10,2); null from a magnitude of 10^8."""
    return f"CASE WHEN abs({h}) < 10000000000 THEN CAST({h} AS DECIMAL(18, 0)) / 100 END"


# Balance steps with every value held as integer hundredths, so that each
# half-up rounding is an exact integer operation.
def _balance_ctes(qs: int, qe: int) -> str:
    return (_category_grid(qs, qe, _counts_ctes(qs, qe)) + f""",
nd AS (SELECT count(*) AS n FROM district_codes),
tot AS (SELECT ym, district_code, sum(establishments) AS total FROM dense GROUP BY ym, district_code),
sh AS (
  SELECT d.*, d.ym // 100 AS year, (d.ym % 100 - 1) // 3 + 1 AS quarter,
         {_hundredths("d.establishments / CAST(CASE WHEN t.total = 0 THEN 1 ELSE t.total END AS DOUBLE) * 10000.0")}
           AS share_h
  FROM dense d JOIN tot t ON t.ym = d.ym AND t.district_code = d.district_code),
gp AS (
  SELECT s.*, CASE WHEN nd.n > 1 THEN {_half_up_div(
      "(sum(s.share_h) OVER (PARTITION BY s.ym, s.cat_major, s.cat_mid, s.cat_minor) - s.share_h)", "(nd.n - 1)")}
      END AS others_h
  FROM sh s, nd),
gp2 AS (SELECT *, share_h - others_h AS gap_h FROM gp),
vr0 AS (
  SELECT ym, year, quarter, district_code, count(gap_h) AS k, sum(gap_h) AS sg,
         stddev_samp(gap_h / 100.0) AS sd_raw
  FROM gp2 GROUP BY ym, year, quarter, district_code),
vr1 AS (
  SELECT *, CASE WHEN k > 0 THEN {_half_up_div("sg * 10000", "k")} END AS mean_h,
         CASE WHEN sd_raw IS NULL THEN NULL
              WHEN {_hundredths("sd_raw * 10000.0")} = 0 THEN 1
              ELSE {_hundredths("sd_raw * 10000.0")} END AS sd_h
  FROM vr0),
vr2 AS (
  SELECT *, CASE WHEN abs(mean_h) < 10000000000 AND abs(sd_h) < 10000000000 THEN
           {_hundredths("(CAST(mean_h AS DOUBLE) / 100.0) / (CAST(sd_h AS DOUBLE) / 100.0) * 1000000.0")} END
           AS ratio_h
  FROM vr1),
vr3 AS (SELECT *, CASE WHEN abs(ratio_h) < 10000000000 THEN ratio_h END AS ratio_ok FROM vr2),
qm AS (
  SELECT *, count(ratio_ok) OVER (PARTITION BY year, quarter, district_code) AS qk,
         sum(ratio_ok) OVER (PARTITION BY year, quarter, district_code) AS qs
  FROM vr3),
bal AS (
  SELECT *, CASE WHEN qk > 0 THEN {_half_up_div(_half_up_div("qs * 10000", "qk"), "10000")} END AS balance_h
  FROM qm)""")


_BALANCE_CTES = _balance_ctes(QS, QE)

CATEGORY_SHARE = (f"{_BALANCE_CTES}\nSELECT ym, year, quarter, district_code, {CATS}, "
                  f"CAST({_as_decimal('share_h')} AS DECIMAL(10, 2)) AS share FROM sh")

LEAVE_ONE_OUT_GAP = (f"{_BALANCE_CTES}\nSELECT ym, year, quarter, district_code, {CATS}, "
                     f"CAST({_as_decimal('share_h')} AS DECIMAL(10, 2)) AS share, "
                     f"CAST({_as_decimal('others_h')} AS DECIMAL(10, 2)) AS others, "
                     f"CAST({_as_decimal('gap_h')} AS DECIMAL(11, 2)) AS gap FROM gp2")

INVERSE_VARIATION = (f"{_BALANCE_CTES}\nSELECT ym, year, quarter, district_code, "
                     f"CAST({_as_decimal('mean_h')} AS DECIMAL(10, 2)) AS mean, "
                     f"CAST({_as_decimal('sd_h')} AS DECIMAL(10, 2)) AS sd, "
                     f"CAST({_as_decimal('ratio_ok')} AS DECIMAL(10, 2)) AS ratio FROM vr3")

QUARTERLY_MEAN = (f"{_BALANCE_CTES}\nSELECT ym, year, quarter, district_code, "
                  f"CAST({_as_decimal('balance_h')} AS DECIMAL(10, 2)) AS balance FROM bal")

def _publish_balance(qs: int, qe: int, counts: str = "") -> str:
    """The balance of a quarter, from counts made for it alone or from the table ``counts``."""
    ctes = _balance_ctes(qs, qe)
    if counts:
        ctes = ctes.replace("counts AS (SELECT ym,", f"counts AS (SELECT * FROM ({counts}) WHERE ym BETWEEN {qs} AND {qe}), "
                            "quarter_counts AS (SELECT ym,", 1)
    return f"""{ctes}
SELECT b.ym AS BASE_YM, b.quarter AS BASE_QU_CODE, d.province_code AS CTNP_CODE, b.district_code AS SGGU_CODE,
       d.province_name AS CTNP_NM, d.district_name AS SGGU_NM,
       CAST({_as_decimal('b.balance_h')} AS DECIMAL(10, 2)) AS RBIZ_TOID_BALN_IDEX,
       {_round("CAST(" + _as_decimal('b.balance_h') + " AS DOUBLE) / nullif(x.baseline, 0) * 100", 2)}
         AS RBIZ_TOID_BALN_STDZ_IDEX
FROM bal b JOIN district_codes d ON d.district_code = b.district_code
JOIN index_baselines x ON x.index_name = 'TB_TS_RBBI'"""


PUBLISH_BALANCE_INDEX = _publish_balance(QS, QE)

BALANCE_ALL_QUARTERS = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_publish_balance(y * 100 + q, y * 100 + q + 2)})" for y in (2019, 2020) for q in (1, 4, 7, 10))

DISTRICT_SCORECARD = f"""WITH {_grid_cte(S, E)},
dens AS (SELECT BASE_YM AS ym, SGGU_CODE AS district_code, sum(RBIZ_TOID_DST_IDEX) AS density
         FROM ({PUBLISH_DENSITY_INDEX}) GROUP BY 1, 2),
catch AS (SELECT BASE_YM AS ym, SGGU_CODE AS district_code, RBIZ_TOID_BHD_PUL_IDEX AS catchment
          FROM ({PUBLISH_CATCHMENT_INDEX})),
ppi AS (SELECT BASE_YM AS ym, SGGU_CODE AS district_code, PTT_PURCP_IDEX AS purchasing_power
        FROM ({PUBLISH_PURCHASING_POWER_INDEX})),
act AS (SELECT BASE_YM AS ym, SGGU_CODE AS district_code, RBIZ_TOID_ACVT_IDEX AS activity
        FROM ({PUBLISH_ACTIVITY_INDEX})),
chg AS (SELECT BASE_YM AS ym, SGGU_CODE AS district_code, RBIZ_TOID_CHG_RT_IDEX AS change
        FROM ({PUBLISH_CHANGE_INDEX})),
bal AS (SELECT BASE_YM AS ym, SGGU_CODE AS district_code, CAST(RBIZ_TOID_BALN_IDEX AS DOUBLE) AS balance
        FROM ({BALANCE_ALL_QUARTERS}))
SELECT g.ym, g.district_code, g.district_name, d.density, c.catchment, p.purchasing_power, a.activity, h.change,
       b.balance
FROM grid g
LEFT JOIN dens d ON d.ym = g.ym AND d.district_code = g.district_code
LEFT JOIN catch c ON c.ym = g.ym AND c.district_code = g.district_code
LEFT JOIN ppi p ON p.ym = g.ym AND p.district_code = g.district_code
LEFT JOIN act a ON a.ym = g.ym AND a.district_code = g.district_code
LEFT JOIN chg h ON h.ym = g.ym AND h.district_code = g.district_code
LEFT JOIN bal b ON b.ym = g.ym AND b.district_code = g.district_code"""

def _long_form(sql: str, table: str, raw: str, scaled: str, with_categories: bool = False) -> str:
    cats = ("RBIZ_TOID_LGLS_NM AS cat_major, RBIZ_TOID_MDCL_NM AS cat_mid, RBIZ_TOID_SMCS_NM AS cat_minor"
            if with_categories else
            "CAST(NULL AS VARCHAR) AS cat_major, CAST(NULL AS VARCHAR) AS cat_mid, CAST(NULL AS VARCHAR) AS cat_minor")
    return (f"SELECT '{table}' AS index_name, BASE_YM AS ym, SGGU_CODE AS district_code, {cats}, "
            f"CAST({raw} AS DOUBLE) AS raw, CAST({scaled} AS DOUBLE) AS scaled FROM ({sql})")


def _all_indices(change_sql: str, balance_sql: str = PUBLISH_BALANCE_INDEX) -> str:
    parts = [
        _long_form(PUBLISH_CATCHMENT_INDEX, "TB_TS_RBBPI", "RBIZ_TOID_BHD_PUL_IDEX", "RBIZ_TOID_BHD_PUL_STDZ_IDEX"),
        _long_form(PUBLISH_ACTIVITY_INDEX, "TB_TS_RBAI", "RBIZ_TOID_ACVT_IDEX", "RBIZ_TOID_ACVT_STDZ_IDEX"),
        _long_form(change_sql, "TB_TS_RBCRI", "RBIZ_TOID_CHG_RT_IDEX", "RBIZ_TOID_CHG_RT_STDZ_IDEX"),
        _long_form(PUBLISH_DENSITY_INDEX, "TB_TS_RBDI", "RBIZ_TOID_DST_IDEX", "RBIZ_TOID_DST_STDZ_IDEX", True),
        _long_form(PUBLISH_PURCHASING_POWER_INDEX, "TB_TS_PPI", "PTT_PURCP_IDEX", "PTT_PURCP_STDZ_IDEX"),
        _long_form(balance_sql, "TB_TS_RBBI", "RBIZ_TOID_BALN_IDEX", "RBIZ_TOID_BALN_STDZ_IDEX"),
    ]
    return "\nUNION ALL\n".join(parts)


BUILD_ALL_INDICES = _all_indices(PUBLISH_CHANGE_INDEX)

BUILD_EVERYTHING = _all_indices(_change_index("count(*)", S), _publish_balance(QS, QE, ESTABLISHMENT_COUNTS))

RESUME_INTERRUPTED_RUN = f"""SELECT mart, NULL AS index_name, ym, district_code, {CATS}, value, mean_salary,
       CAST(NULL AS DOUBLE) AS raw, CAST(NULL AS DOUBLE) AS scaled FROM ({BUILD_ALL_MARTS})
UNION ALL
SELECT NULL, index_name, ym, district_code, {CATS}, NULL, NULL, raw, scaled FROM ({BUILD_EVERYTHING})"""

def _months(s: int, e: int) -> list[int]:
    out, m = [], s
    while m <= e:
        out.append(m)
        m = m + 1 if m % 100 < 12 else (m // 100 + 1) * 100 + 1
    return out


BACKFILL_MARTS_BY_MONTH = "\nUNION ALL\n".join(
    [f"SELECT * FROM (WITH {_counts_ctes(m, m)} SELECT 'count' AS mart, ym, district_code, {CATS}, "
     f"establishments AS value, CAST(NULL AS DOUBLE) AS mean_salary FROM counts)" for m in _months(HS, E)]
    + [f"SELECT * FROM (WITH {_residents_cte(HS, E)} SELECT 'resident', ym, district_code, NULL, NULL, NULL, "
       f"residents, CAST(NULL AS DOUBLE) FROM residents)",
       f"SELECT * FROM (WITH {_wage_cte(HS, E)} SELECT 'wage', ym, district_code, NULL, NULL, NULL, workers, "
       f"mean_salary FROM wages)"])

def _monthly_default_run(m: int) -> str:
    """The run for month m on marts backfilled month by month: every count is a one-month run."""
    q0 = m - 2
    prior = m - 100
    density = (_category_grid(m, m, _counts_ctes(m, m)) + "\n" + _published(
        "(SELECT d.*, coalesce(CASE WHEN trunc(a.area) <> 0 THEN d.establishments / trunc(a.area) END, 0.0) AS v "
        "FROM dense d LEFT JOIN district_areas a ON a.district_code = d.district_code)",
        "x.v", "TB_TS_RBDI", "RBIZ_TOID_DST_IDEX", "RBIZ_TOID_DST_STDZ_IDEX",
        "x.cat_major AS RBIZ_TOID_LGLS_NM, x.cat_mid AS RBIZ_TOID_MDCL_NM, "
        "replace(x.cat_minor, ',', '/') AS RBIZ_TOID_SMCS_NM,"))
    catchment = f"WITH {_merge_populations_cte(m, m)}, {_grid_cte(m, m)}\n" + _published(
        "(SELECT g.*, coalesce(t.catchment, 0.0) AS v FROM grid g LEFT JOIN merged t "
        "ON t.ym = g.ym AND t.district_code = g.district_code)",
        "x.v", "TB_TS_RBBPI", "RBIZ_TOID_BHD_PUL_IDEX", "RBIZ_TOID_BHD_PUL_STDZ_IDEX")
    ppi = f"WITH {_wage_cte(m, m)}, {_grid_cte(m, m)}\n" + _published(
        "(SELECT g.*, coalesce(w.mean_salary, 0.0) AS v FROM grid g LEFT JOIN wages w "
        "ON w.ym = g.ym AND w.district_code = g.district_code)",
        "x.v", "TB_TS_PPI", "PTT_PURCP_IDEX", "PTT_PURCP_STDZ_IDEX")
    activity = f"WITH {_activity_cte(m, m)}\n" + _published(
        "deviation", "x.deviation", "TB_TS_RBAI", "RBIZ_TOID_ACVT_IDEX", "RBIZ_TOID_ACVT_STDZ_IDEX")
    change = f"""WITH
now_n AS (SELECT * FROM (WITH {_counts_ctes(m, m)} SELECT district_code, count(*) AS v FROM counts
                         GROUP BY district_code)),
prior_n AS (SELECT * FROM (WITH {_counts_ctes(prior, prior)} SELECT district_code, count(*) AS v FROM counts
                           GROUP BY district_code)),
yoy AS (SELECT n.district_code, CASE WHEN p.v IS NULL OR p.v = 0 THEN CAST(n.v AS DOUBLE)
                                     ELSE (n.v - p.v) / CAST(p.v AS DOUBLE) END AS change
        FROM now_n n LEFT JOIN prior_n p ON p.district_code = n.district_code),
{_grid_cte(m, m)}
""" + _published("(SELECT g.*, coalesce(y.change, 0.0) AS v FROM grid g LEFT JOIN yoy y "
                 "ON y.district_code = g.district_code)",
                 "x.v", "TB_TS_RBCRI", "RBIZ_TOID_CHG_RT_IDEX", "RBIZ_TOID_CHG_RT_STDZ_IDEX")
    parts = [
        _long_form(catchment, "TB_TS_RBBPI", "RBIZ_TOID_BHD_PUL_IDEX", "RBIZ_TOID_BHD_PUL_STDZ_IDEX"),
        _long_form(activity, "TB_TS_RBAI", "RBIZ_TOID_ACVT_IDEX", "RBIZ_TOID_ACVT_STDZ_IDEX"),
        _long_form(change, "TB_TS_RBCRI", "RBIZ_TOID_CHG_RT_IDEX", "RBIZ_TOID_CHG_RT_STDZ_IDEX"),
        _long_form(density, "TB_TS_RBDI", "RBIZ_TOID_DST_IDEX", "RBIZ_TOID_DST_STDZ_IDEX", True),
        _long_form(ppi, "TB_TS_PPI", "PTT_PURCP_IDEX", "PTT_PURCP_STDZ_IDEX"),
    ]
    if m % 100 % 3 == 0:
        parts.append(_long_form(_publish_balance(q0, m), "TB_TS_RBBI", "RBIZ_TOID_BALN_IDEX",
                                "RBIZ_TOID_BALN_STDZ_IDEX"))
    return "\nUNION ALL\n".join(parts)


MONTHLY_DEFAULT_RUN = _monthly_default_run(202012)

# Each newest version gets a number in its licence_no, so that it can be followed step by step.
ACCOUNT_FOR_LICENCES = "WITH " + _counts_ctes(S, E).replace("latest AS (", "latest AS MATERIALIZED (", 1).replace(
    "SELECT * EXCLUDE (rk) FROM",
    "SELECT * EXCLUDE (rk) REPLACE (licence_no || chr(1) || row_number() OVER () AS licence_no) FROM", 1) + """
SELECT authority_code,
       CASE WHEN licence_no NOT IN (SELECT licence_no FROM classified) THEN 'not_food'
            WHEN licence_no NOT IN (SELECT licence_no FROM iv0 WHERE last0 IS NOT NULL) THEN 'no_end'
            WHEN licence_no NOT IN (SELECT licence_no FROM intervals) THEN 'outside_period'
            WHEN licence_no NOT IN (SELECT licence_no FROM attached) THEN 'no_district'
            WHEN licence_no NOT IN (SELECT licence_no FROM detail) THEN 'no_month'
            ELSE 'counted' END AS outcome,
       count(*) AS versions,
       count(DISTINCT (split_part(licence_no, chr(1), 1), authority_code, service_id)) AS licences
FROM latest GROUP BY ALL"""

LICENCE_SURVIVAL_BY_DISTRICT = f"""WITH {_intervals_cte(201601, 202112)}, {REFRESHED_CTE}, {ATTACHED_CTE},
opened AS (
  SELECT district_code, (last_ym // 100 - first_ym // 100) * 12 + last_ym % 100 - first_ym % 100 AS duration,
         last_ym < 202112 AS closed
  FROM attached WHERE first_ym > 201601 AND {_valid('first_ym')} AND {_valid('last_ym')}),
since AS (SELECT district_code, unnest(range(max(duration) + 1)) AS months FROM opened GROUP BY district_code),
risk AS (
  SELECT s.district_code, s.months, count(*) AS at_risk, count(*) FILTER (WHERE o.closed AND o.duration = s.months) AS closures
  FROM since s JOIN opened o ON o.district_code = s.district_code AND o.duration >= s.months GROUP BY ALL)
SELECT r.district_code, CAST(r.months AS INTEGER) AS months, r.at_risk, r.closures,
       (SELECT product(1 - p.closures / p.at_risk) FROM risk p
        WHERE p.district_code = r.district_code AND p.months <= r.months) AS survival
FROM risk r"""

CALIBRATE_BASELINES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS index_name, CAST(max({raw}) AS DOUBLE) AS baseline FROM ({sql})" for table, raw, sql in (
        ("TB_TS_RBDI", "RBIZ_TOID_DST_IDEX", PUBLISH_DENSITY_INDEX),
        ("TB_TS_RBBPI", "RBIZ_TOID_BHD_PUL_IDEX", PUBLISH_CATCHMENT_INDEX),
        ("TB_TS_PPI", "PTT_PURCP_IDEX", PUBLISH_PURCHASING_POWER_INDEX),
        ("TB_TS_RBAI", "RBIZ_TOID_ACVT_IDEX", PUBLISH_ACTIVITY_INDEX),
        ("TB_TS_RBCRI", "RBIZ_TOID_CHG_RT_IDEX", PUBLISH_CHANGE_INDEX),
        ("TB_TS_RBBI", "RBIZ_TOID_BALN_IDEX", BALANCE_ALL_QUARTERS)))


def _side_by_side(old: str, new: str) -> str:
    key = f"ym, {CATS}, district_code"
    return (f"SELECT {key}, coalesce(o.establishments, 0) AS before, coalesce(n.establishments, 0) AS after "
            f"FROM ({old}) o FULL JOIN ({new}) n USING ({key})")


REVISE_COUNT_MART = "SELECT * FROM (" + _side_by_side(
    ESTABLISHMENT_COUNTS.replace("FROM licence_versions", "FROM licence_versions WHERE registered_at IS NULL "
                                 "OR registered_at < TIMESTAMP '2021-07-01 00:00:00'"),
    ESTABLISHMENT_COUNTS) + ") WHERE before <> after"

REPAIR_FAILED_ADDRESSES = _side_by_side(ESTABLISHMENT_COUNTS, f"""WITH {_intervals_cte(S, E)}, {REFRESHED_CTE},
failures AS (SELECT DISTINCT addr FROM cache_after WHERE coalesce(district_code, '') = ''),
{CLEAN_CTE.replace("FROM uncached", "FROM failures")}, {GAZETTEER_CTE},
repaired AS (
  SELECT c.addr, CASE WHEN coalesce(c.district_code, '') = '' THEN g.district_code ELSE c.district_code END AS district_code
  FROM cache_after c LEFT JOIN gresolved g ON g.addr = c.addr),
{ATTACHED_CTE.replace("cache_after", "repaired")}, {_calendar_cte(S, E)},
detail AS ({_expand('attached', f'{CATS}, district_code')})
SELECT ym, {CATS}, district_code, count(*) AS establishments FROM detail GROUP BY ALL""")

COUNT_VINTAGES = "\nUNION ALL\n".join(
    f"""SELECT DATE '{m // 100}-{m % 100:02}-01' AS vintage, ym, district_code, CAST(sum(establishments) AS BIGINT) AS establishments
FROM ({ESTABLISHMENT_COUNTS.replace("FROM licence_versions", "FROM licence_versions WHERE registered_at IS NULL OR registered_at < "
                                    f"TIMESTAMP '{m // 100}-{m % 100:02}-01 00:00:00'")})
WHERE ym < {m} GROUP BY ym, district_code""" for m in _months(202001, 202112))


def _month_number(c: str) -> str:
    return f"({c} // 100 * 12 + {c} % 100 - 1)"


def _number_month(c: str) -> str:
    return f"CAST({c} // 12 * 100 + {c} % 12 + 1 AS INTEGER)"


# Month by month: the months traded and not suspended, then runs of successive ones.
LICENCE_ACTIVE_PERIODS = f"""WITH {_intervals_cte(201601, 202112, True)},
traded AS (
  SELECT DISTINCT {KEY}, unnest(range({_month_number("first_ym")}, {_month_number("last_ym")} + 1)) AS o
  FROM intervals WHERE {_valid("first_ym")} AND {_valid("last_ym")}),
dated AS (
  SELECT {KEY}, {_month("susp_start")} AS s, {_month("susp_end")} AS e, {_month("reopen")} AS r FROM licence_versions),
suspended AS (
  SELECT {KEY}, s, CASE WHEN {_valid("r")} AND r >= s THEN r WHEN {_valid("e")} AND e >= s THEN e END AS until
  FROM dated WHERE {_valid("s")}),
off AS (
  SELECT DISTINCT {KEY}, unnest(range({_month_number("s")}, {_month_number("until")} + 1)) AS o FROM suspended WHERE until IS NOT NULL),
live AS (SELECT *, o - row_number() OVER (PARTITION BY {KEY} ORDER BY o) AS run FROM (SELECT * FROM traded EXCEPT SELECT * FROM off))
SELECT {KEY}, {_number_month("min(o)")} AS start_ym, {_number_month("max(o)")} AS end_ym, CAST(count(*) AS INTEGER) AS months
FROM live GROUP BY {KEY}, run"""

PREMISES_VACANCIES = f"""WITH {_intervals_cte(201601, 202112)}, {REFRESHED_CTE},
occupied AS (
  SELECT DISTINCT road_addr, unnest(range({_month_number("first_ym")}, {_month_number("last_ym")} + 1)) AS o
  FROM trimmed WHERE road_addr <> '' AND {_valid("first_ym")} AND {_valid("last_ym")}),
nxt AS (SELECT *, lead(o) OVER (PARTITION BY road_addr ORDER BY o) AS later FROM occupied),
codes AS (SELECT addr, min(district_code) AS district_code FROM cache_after WHERE district_code <> '' GROUP BY addr)
SELECT road_addr, {_number_month("(o + 1)")} AS from_ym, CASE WHEN later IS NOT NULL THEN {_number_month("(later - 1)")} END AS to_ym,
       CAST(coalesce(later, {_month_number("202112")} + 1) - o - 1 AS INTEGER) AS months, district_code
FROM nxt LEFT JOIN codes ON addr = road_addr
WHERE coalesce(later, {_month_number("202112")} + 1) > o + 1"""

# Queries stated by reference SQL, by catalog name.
REFERENCE_SQL = {
    "latest_licence_versions": LATEST_LICENCE_VERSIONS,
    "normalize_licence_dates": NORMALIZE_LICENCE_DATES,
    "classify_licences": CLASSIFY_LICENCES,
    "licence_operating_intervals": LICENCE_OPERATING_INTERVALS,
    "licence_operating_intervals_documented": LICENCE_OPERATING_INTERVALS_DOCUMENTED,
    "expand_active_months": EXPAND_ACTIVE_MONTHS,
    "trim_addresses": TRIM_ADDRESSES,
    "uncached_addresses": UNCACHED_ADDRESSES,
    "clean_addresses": CLEAN_ADDRESSES,
    "accept_lookup_results": ACCEPT_LOOKUP_RESULTS,
    "resolve_addresses_gazetteer": RESOLVE_ADDRESSES_GAZETTEER,
    "refresh_address_cache": REFRESH_ADDRESS_CACHE,
    "refresh_address_cache_gazetteer": REFRESH_ADDRESS_CACHE_GAZETTEER,
    "attach_district": ATTACH_DISTRICT,
    "licences_without_district": LICENCES_WITHOUT_DISTRICT,
    "establishment_month_detail": ESTABLISHMENT_MONTH_DETAIL,
    "establishment_counts": ESTABLISHMENT_COUNTS,
    "establishment_counts_documented": ESTABLISHMENT_COUNTS_DOCUMENTED,
    "remap_district_codes": REMAP_DISTRICT_CODES,
    "district_residents": DISTRICT_RESIDENTS,
    "active_workplaces": ACTIVE_WORKPLACES,
    "implied_salary": IMPLIED_SALARY,
    "wage_and_workforce": WAGE_AND_WORKFORCE,
    "potential_population": POTENTIAL_POPULATION,
    "merge_populations": MERGE_POPULATIONS,
    "district_totals": DISTRICT_TOTALS,
    "categories_present": CATEGORIES_PRESENT,
    "year_over_year": YEAR_OVER_YEAR,
    "merge_activity_inputs": MERGE_ACTIVITY_INPUTS,
    "deviation_from_mean": DEVIATION_FROM_MEAN,
    "densify_district_month": DENSIFY_DISTRICT_MONTH,
    "densify_category_month": DENSIFY_CATEGORY_MONTH,
    "densify_category_quarter": DENSIFY_CATEGORY_QUARTER,
    "sanitize_labels": SANITIZE_LABELS,
    "count_per_area": COUNT_PER_AREA,
    "baseline_lookup": BASELINE_LOOKUP,
    "scale_to_baseline": SCALE_TO_BASELINE,
    "validate_licence_dates": VALIDATE_LICENCE_DATES,
    "validate_pension_rows": VALIDATE_PENSION_ROWS,
    "check_reference_tables": CHECK_REFERENCE_TABLES,
    "licence_change_feed_current_state": LICENCE_CHANGE_FEED_CURRENT_STATE,
    "wage_mart_stream": WAGE_MART_STREAM,
    "address_resolution_stream": ADDRESS_RESOLUTION_STREAM,
    "scan_registers_jdbc": SCAN_REGISTERS_JDBC,
    "publish_density_index": PUBLISH_DENSITY_INDEX,
    "publish_catchment_index": PUBLISH_CATCHMENT_INDEX,
    "publish_purchasing_power_index": PUBLISH_PURCHASING_POWER_INDEX,
    "publish_activity_index": PUBLISH_ACTIVITY_INDEX,
    "publish_change_index": PUBLISH_CHANGE_INDEX,
    "change_index_establishments": CHANGE_INDEX_ESTABLISHMENTS,
    "build_count_mart": BUILD_COUNT_MART,
    "build_resident_mart": BUILD_RESIDENT_MART,
    "build_wage_mart": BUILD_WAGE_MART,
    "build_all_marts": BUILD_ALL_MARTS,
    "read_mart_period": READ_MART_PERIOD,
    "write_mart_replace": WRITE_MART_REPLACE,
    "write_scores_append": WRITE_SCORES_APPEND,
    "licence_churn_by_district": LICENCE_CHURN_BY_DISTRICT,
    "category_share": CATEGORY_SHARE,
    "leave_one_out_gap": LEAVE_ONE_OUT_GAP,
    "inverse_variation": INVERSE_VARIATION,
    "quarterly_mean": QUARTERLY_MEAN,
    "publish_balance_index": PUBLISH_BALANCE_INDEX,
    "build_all_indices": BUILD_ALL_INDICES,
    "build_everything": BUILD_EVERYTHING,
    "resume_interrupted_run": RESUME_INTERRUPTED_RUN,
    "balance_all_quarters": BALANCE_ALL_QUARTERS,
    "district_scorecard": DISTRICT_SCORECARD,
    "backfill_marts_by_month": BACKFILL_MARTS_BY_MONTH,
    "monthly_default_run": MONTHLY_DEFAULT_RUN,
    "account_for_licences": ACCOUNT_FOR_LICENCES,
    "licence_survival_by_district": LICENCE_SURVIVAL_BY_DISTRICT,
    "calibrate_baselines": CALIBRATE_BASELINES,
    "revise_count_mart": REVISE_COUNT_MART,
    "repair_failed_addresses": REPAIR_FAILED_ADDRESSES,
    "build_detail_mart": ESTABLISHMENT_MONTH_DETAIL,
    "count_vintages": COUNT_VINTAGES,
    "licence_active_periods": LICENCE_ACTIVE_PERIODS,
    "premises_vacancies": PREMISES_VACANCIES,
}
