"""Reference SQL (DuckDB dialect) stating what each arrivals query returns.

The input tables are views under their own names. Tests run these statements and compare the
Spark results with them. DuckDB rounds when casting a double to an integer, so every whole
number is truncated first.
"""

# Clean arrival records, one row per input row (before the dedup).
_CLEAN = """
clean AS (
  SELECT adm_num, cic_id, country_of_origin, arr_port, arr_mode_code, arr_state_code,
         arr_date, dep_date, visa_code, visatype, visa_issuing_state, airline, flt_no,
         date_added, CAST(year(arr_date) AS INTEGER) AS year,
         CAST(month(arr_date) AS INTEGER) AS month
  FROM (
    SELECT TRY_CAST(trunc(admnum) AS BIGINT) AS adm_num,
           TRY_CAST(trunc(cicid) AS INTEGER) AS cic_id,
           TRY_CAST(trunc(i94cit) AS INTEGER) AS country_of_origin,
           i94port AS arr_port,
           TRY_CAST(trunc(i94mode) AS INTEGER) AS arr_mode_code,
           coalesce(i94addr, 'UNK') AS arr_state_code,
           DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arr_date,
           coalesce(DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER),
                    DATE '9999-12-31') AS dep_date,
           TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_code,
           visatype,
           coalesce(visapost, 'UNK') AS visa_issuing_state,
           CASE WHEN airline IS NULL AND i94mode IS NOT NULL AND trunc(i94mode) <> 1
                THEN 'Not Applicable' ELSE airline END AS airline,
           CASE WHEN fltno IS NULL OR fltno = '' THEN '0'
                ELSE regexp_replace(fltno, '^0+', '') END AS flt_no,
           CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}')
                THEN TRY_CAST(TRY_STRPTIME(dtadfile, '%Y%m%d') AS DATE) END AS date_added
    FROM arrival_records
  ) c
)"""

_DIMS = """
mode_dim AS (SELECT TRY_CAST(trim(code) AS INTEGER) AS code, mode FROM travel_modes),
country_dim AS (
  SELECT TRY_CAST(trim(code) AS INTEGER) AS code, name FROM country_codes
  WHERE name IS NOT NULL AND NOT contains(name, 'No Country Code')
    AND NOT contains(name, 'INVALID')),
ports_dim AS (
  SELECT code, ports FROM port_codes
  WHERE ports IS NOT NULL AND NOT contains(ports, 'No PORT Code')),
airports_dim AS (
  SELECT DISTINCT ident, type, name, elevation_ft, iso_country,
         coalesce(iso_region, 'UNKNOWN') AS iso_region,
         coalesce(municipality, 'UNKNOWN') AS municipality,
         coalesce(gps_code, 'UNKNOWN') AS gps_code,
         iata_code,
         regexp_replace(coalesce(local_code, 'UNKNOWN'), '^0+', '') AS local_code,
         TRY_CAST(trim(CASE WHEN strpos(coordinates, ',') > 0
                            THEN substr(coordinates, 1, strpos(coordinates, ',') - 1)
                            ELSE coordinates END) AS DOUBLE) AS latitude,
         CASE WHEN strpos(coordinates, ',') > 0
              THEN TRY_CAST(trim(substr(coordinates, strpos(coordinates, ',') + 1))
                            AS DOUBLE) END AS longitude
  FROM airport_codes WHERE iata_code IS NOT NULL),
states_dim AS (
  SELECT s.code AS state_code, s.state AS state_name, c.city, c.total_population AS total_city_pop
  FROM (SELECT DISTINCT code, state FROM state_codes) s
  LEFT JOIN (SELECT DISTINCT city, state_code, total_population FROM city_demographics) c
    ON s.code = c.state_code),
visa_dim AS (
  SELECT v.code, p.type, v."desc"
  FROM (SELECT TRY_CAST(trim(code) AS INTEGER) AS code, visa_desc AS "desc"
        FROM visa_categories) v
  LEFT JOIN (SELECT DISTINCT TRY_CAST(trunc(i94visa) AS INTEGER) AS code, visatype AS type
             FROM arrival_records) p ON v.code = p.code),
date_dim AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, strftime(date, '%Y%m%d') AS datekey,
         CAST(quarter(date) AS INTEGER) AS quarter, CAST(day(date) AS INTEGER) AS day_of_month,
         CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
         CAST(weekofyear(date) AS INTEGER) AS week_of_year
  FROM (SELECT DISTINCT DATE '1960-01-01' + TRY_CAST(trunc(d) AS INTEGER) AS date
        FROM (SELECT arrdate AS d FROM arrival_records UNION ALL
              SELECT depdate FROM arrival_records) x WHERE d IS NOT NULL) y
  WHERE date IS NOT NULL),
traveller_dim AS (
  SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cicid,
         TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
         TRY_CAST(trunc(i94bir) AS INTEGER) AS age_in_years, gender,
         coalesce(occup, 'UNK') AS occup,
         TRY_CAST(trunc(i94res) AS INTEGER) AS country_of_res
  FROM arrival_records)"""

_FACT = """
fact AS (
  SELECT DISTINCT * FROM clean
  WHERE arr_mode_code IN (SELECT code FROM mode_dim)
    AND country_of_origin IN (SELECT code FROM country_dim)
    AND (arr_port IN (SELECT code FROM ports_dim)
         OR arr_port IN (SELECT local_code FROM airports_dim))
    AND visa_code IN (SELECT code FROM visa_dim)
    AND arr_state_code IN (SELECT state_code FROM states_dim))"""

_WITH = "WITH " + ",".join([_CLEAN, _DIMS, _FACT])

DIM_MODE_SQL = _WITH + "\nSELECT * FROM mode_dim"
DIM_COUNTRY_SQL = _WITH + "\nSELECT * FROM country_dim"
DIM_PORTS_SQL = _WITH + "\nSELECT * FROM ports_dim"
DIM_AIRPORTS_SQL = _WITH + "\nSELECT * FROM airports_dim"
DIM_STATES_SQL = _WITH + "\nSELECT * FROM states_dim"
DIM_DATE_SQL = _WITH + "\nSELECT * FROM date_dim"
DIM_VISA_SQL = _WITH + "\nSELECT * FROM visa_dim"
DIM_TRAVELLER_SQL = _WITH + "\nSELECT * FROM traveller_dim"
STAGE_ARRIVALS_SQL = _WITH + "\nSELECT DISTINCT * FROM clean"
FACT_ARRIVALS_SQL = _WITH + "\nSELECT * FROM fact"

REJECTED_ARRIVALS_SQL = _WITH + """
SELECT cic_id, adm_num, arr_date, failed FROM (
  SELECT cic_id, adm_num, arr_date, list_filter([
      CASE WHEN arr_mode_code IS NULL OR arr_mode_code NOT IN (SELECT code FROM mode_dim
                                                               WHERE code IS NOT NULL)
           THEN 'mode' END,
      CASE WHEN country_of_origin IS NULL OR country_of_origin NOT IN (
                SELECT code FROM country_dim WHERE code IS NOT NULL) THEN 'country' END,
      CASE WHEN arr_port IS NULL OR (arr_port NOT IN (SELECT code FROM ports_dim
                                                      WHERE code IS NOT NULL)
                AND arr_port NOT IN (SELECT local_code FROM airports_dim
                                     WHERE local_code IS NOT NULL)) THEN 'port' END,
      CASE WHEN visa_code IS NULL OR visa_code NOT IN (SELECT code FROM visa_dim
                                                       WHERE code IS NOT NULL)
           THEN 'visa' END,
      CASE WHEN arr_state_code IS NULL OR arr_state_code NOT IN (
                SELECT state_code FROM states_dim WHERE state_code IS NOT NULL)
           THEN 'state' END], lambda x: x IS NOT NULL) AS failed
  FROM (SELECT DISTINCT * FROM clean) s
) r WHERE len(failed) > 0"""

VISAS_BY_CATEGORY_SQL = _WITH + """
SELECT visa_code, count(*) AS arrivals FROM fact
WHERE year = 2016 AND month = 4
  AND visa_code IN (SELECT code FROM visa_dim) AND arr_date IN (SELECT date FROM date_dim)
GROUP BY visa_code"""

VISAS_TOTAL_SQL = _WITH + """
SELECT CAST(sum(arrivals) AS BIGINT) AS total FROM (
  SELECT visa_code, count(*) AS arrivals FROM fact
  WHERE year = 2016 AND month = 4
    AND visa_code IN (SELECT code FROM visa_dim) AND arr_date IN (SELECT date FROM date_dim)
  GROUP BY visa_code) t"""

ARRIVALS_BY_MODE_SQL = _WITH + """
SELECT mode, no_of_entries,
       CAST(row_number() OVER (ORDER BY no_of_entries DESC, mode) AS INTEGER) AS rank
FROM (SELECT m.mode, count(*) AS no_of_entries FROM fact f
      JOIN mode_dim m ON f.arr_mode_code = m.code GROUP BY m.mode) t"""

BUSIEST_PORT_SQL = _WITH + """,
names AS (SELECT DISTINCT code, trim(ports) AS port_name FROM ports_dim
          UNION SELECT DISTINCT local_code, name FROM airports_dim)
SELECT port_name, no_of_entries,
       CAST(row_number() OVER (ORDER BY no_of_entries DESC, port_name) AS INTEGER) AS rank
FROM (SELECT n.port_name, count(*) AS no_of_entries FROM fact f
      JOIN names n ON f.arr_port = n.code
      WHERE weekofyear(f.arr_date) = 14 GROUP BY n.port_name) t"""

ARRIVALS_BY_STATE_SQL = _WITH + """
SELECT s.state_code, s.state_name, count(*) AS arrivals FROM fact f
JOIN (SELECT DISTINCT state_code, state_name FROM states_dim) s
  ON f.arr_state_code = s.state_code
WHERE f.arr_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
GROUP BY s.state_code, s.state_name"""

OCCUPATIONS_BY_VISA_SQL = _WITH + """
SELECT t.occup, count(*) AS travellers FROM fact f
JOIN (SELECT DISTINCT * FROM traveller_dim) t ON f.cic_id = t.cicid
WHERE f.visatype = 'F1' GROUP BY t.occup"""

ARRIVALS_BY_AGE_BAND_SQL = _WITH + """
SELECT visa_code, age_band, sum(n) AS arrivals FROM (
  SELECT DISTINCT t.*, c.visa_code, c.n,
         CAST(floor(t.age_in_years / 10) * 10 AS INTEGER) AS age_band
  FROM traveller_dim t
  JOIN (SELECT cic_id, visa_code, count(*) AS n FROM fact GROUP BY cic_id, visa_code) c
    ON t.cicid = c.cic_id) d
GROUP BY visa_code, age_band"""

ARRIVALS_BY_PERIOD_SQL = _WITH + """
SELECT d.year, d.month, count(*) AS arrivals FROM fact f
JOIN date_dim d ON f.arr_date = d.date GROUP BY d.year, d.month"""

ARRIVALS_BY_WEEK_SQL = _WITH + """
SELECT CAST(isoyear(d.date) AS INTEGER) AS iso_year, d.week_of_year AS iso_week,
       count(*) AS arrivals
FROM fact f JOIN date_dim d ON f.arr_date = d.date GROUP BY 1, 2"""

ARRIVALS_STAY_BY_VISA_SQL = _WITH + """
SELECT visa_code, count(*) AS travellers, avg(dep_date - arr_date) AS avg_stay_days,
       CAST(max(dep_date - arr_date) AS INTEGER) AS max_stay_days
FROM fact WHERE dep_date <> DATE '9999-12-31' AND dep_date >= arr_date
GROUP BY visa_code"""

ARRIVALS_BY_COUNTRY_MONTH_SQL = _WITH + """
SELECT f.year, f.month, c.name AS country_name, count(*) AS arrivals
FROM fact f JOIN country_dim c ON f.country_of_origin = c.code
GROUP BY f.year, f.month, c.name"""

PORT_TRAFFIC_BY_MODE_SQL = _WITH + """
SELECT arr_port, mode, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY arr_port) AS share
FROM (SELECT f.arr_port, m.mode, count(*) AS arrivals FROM fact f
      JOIN mode_dim m ON f.arr_mode_code = m.code GROUP BY f.arr_port, m.mode) t"""

def foreign_key_checks_sql(rows: str, table_name: str) -> str:
    """Distinct key values of ``rows`` (a CTE name) missing from their dimensions."""
    return _WITH + f""",
checked AS (SELECT * FROM {rows})
SELECT 'foreign_key' AS "check", '{table_name}' AS table_name, column_name,
       observed, 0 AS expected, observed = 0 AS passed FROM (
  SELECT 'visa_code' AS column_name, count(*) AS observed FROM (
    SELECT visa_code FROM checked EXCEPT SELECT code FROM visa_dim) a
  UNION ALL SELECT 'arr_mode_code', count(*) FROM (
    SELECT arr_mode_code FROM checked EXCEPT SELECT code FROM mode_dim) b
  UNION ALL SELECT 'country_of_origin', count(*) FROM (
    SELECT country_of_origin FROM checked EXCEPT SELECT code FROM country_dim) c
  UNION ALL SELECT 'arr_port', count(*) FROM (
    SELECT arr_port FROM checked EXCEPT (SELECT code FROM ports_dim
                                         UNION ALL SELECT local_code FROM airports_dim)) d
  UNION ALL SELECT 'arr_state_code', count(*) FROM (
    SELECT arr_state_code FROM checked EXCEPT SELECT state_code FROM states_dim) e
) t"""


CHECK_FOREIGN_KEYS_SQL = foreign_key_checks_sql("(SELECT DISTINCT * FROM clean) s",
                                                "stage_arrivals")

CHECK_NOT_NULL_SQL = _WITH + """
SELECT 'not_null' AS "check", table_name, column_name, observed, 0 AS expected,
       observed = 0 AS passed FROM (
  SELECT 'dim_visa' AS table_name, 'code' AS column_name,
         count(*) FILTER (WHERE code IS NULL) AS observed FROM visa_dim
  UNION ALL SELECT 'dim_mode', 'code', count(*) FILTER (WHERE code IS NULL) FROM mode_dim
  UNION ALL SELECT 'dim_country', 'code', count(*) FILTER (WHERE code IS NULL) FROM country_dim
  UNION ALL SELECT 'dim_ports', 'code', count(*) FILTER (WHERE code IS NULL) FROM ports_dim
  UNION ALL SELECT 'dim_airports', 'ident', count(*) FILTER (WHERE ident IS NULL)
            FROM airports_dim
  UNION ALL SELECT 'dim_states', 'state_code', count(*) FILTER (WHERE state_code IS NULL)
            FROM states_dim
  UNION ALL SELECT 'dim_traveller', 'cicid', count(*) FILTER (WHERE cicid IS NULL)
            FROM traveller_dim
  UNION ALL SELECT 'fact_arrivals', 'adm_num', count(*) FILTER (WHERE adm_num IS NULL) FROM fact
) t"""

CHECK_NOT_EMPTY_SQL = _WITH + """
SELECT 'not_empty' AS "check", table_name, '*' AS column_name, observed, 1 AS expected,
       observed >= 1 AS passed FROM (
  SELECT 'dim_mode' AS table_name, count(*) AS observed FROM mode_dim
  UNION ALL SELECT 'dim_country', count(*) FROM country_dim
  UNION ALL SELECT 'dim_ports', count(*) FROM ports_dim
  UNION ALL SELECT 'dim_airports', count(*) FROM airports_dim
  UNION ALL SELECT 'dim_states', count(*) FROM states_dim
  UNION ALL SELECT 'dim_visa', count(*) FROM visa_dim
  UNION ALL SELECT 'dim_traveller', count(*) FROM traveller_dim
) t"""

VISITORS_PRESENT_BY_DAY_SQL = _WITH + """,
stays AS (SELECT * FROM fact WHERE dep_date >= arr_date),
days AS (SELECT CAST(range AS DATE) AS day
         FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 DAY))
SELECT day, s.arr_state_code, count(*) FILTER (arr_date = day) AS arrived,
       count(*) FILTER (dep_date = day) AS departed, count(arr_date) AS present
FROM days CROSS JOIN (SELECT DISTINCT arr_state_code FROM stays) s
LEFT JOIN stays f ON f.arr_state_code = s.arr_state_code AND day BETWEEN arr_date AND dep_date
GROUP BY 1, 2"""

ARRIVALS_CUBE_SQL = _WITH + """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(visa_code) = 0 THEN 'visa' END,
                 CASE WHEN grouping(arr_mode_code) = 0 THEN 'mode' END,
                 CASE WHEN grouping(arr_state_code) = 0 THEN 'state' END,
                 CASE WHEN grouping(country_of_origin) = 0 THEN 'country' END) AS grouped_by,
       year, month, visa_code, arr_mode_code, arr_state_code, country_of_origin,
       count(*) AS arrivals, count(DISTINCT arr_port) AS ports,
       avg(dep_date - arr_date) FILTER (dep_date <> DATE '9999-12-31' AND dep_date >= arr_date)
         AS avg_stay_days
FROM fact
GROUP BY CUBE ((year, month), visa_code, arr_mode_code, arr_state_code, country_of_origin)"""
