"""The flight reports in DuckDB SQL over ``flights_raw``."""


def _parse_number_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN CAST(trim({column}) AS DOUBLE) END"


STANDARD_FLIGHTS = f"""
SELECT flight_id, flight_date AS fl_date, reporting_airline AS unique_carrier,
       origin_airport_seq_id, origin, dest_airport_seq_id, dest, crs_dep_time, dep_time,
       {_parse_number_sql("dep_delay")} AS dep_delay, {_parse_number_sql("taxi_out")} AS taxi_out, wheels_off, wheels_on,
       {_parse_number_sql("taxi_in")} AS taxi_in, crs_arr_time, arr_time, {_parse_number_sql("arr_delay")} AS arr_delay,
       cancelled IS NOT DISTINCT FROM '1.00' AS cancelled, diverted IS NOT DISTINCT FROM '1.00' AS diverted,
       {_parse_number_sql("distance")} AS distance
FROM flights_raw
"""

WITH_FLIGHTS = f"""
WITH flights AS ({STANDARD_FLIGHTS}),
completed AS (SELECT * FROM flights WHERE NOT cancelled AND NOT diverted)
"""

COUNTS = "count(*) AS flights, count(*) FILTER (arr_delay < 15) AS on_time"
RATE = "count(*) FILTER (arr_delay < 15) / count(*) AS on_time_rate"
MEAN_DELAY = "avg(arr_delay) AS avg_arr_delay"

_STATUS = "CASE WHEN arr_delay < 15 THEN 'ON TIME' ELSE 'LATE' END"
_DEPARTURE_HOUR = """
CASE WHEN regexp_full_match(dep_time, '[0-9]{1,4}')
      AND regexp_full_match(lpad(dep_time, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]|2400')
     THEN CAST(left(lpad(dep_time, 4, '0'), 2) AS INTEGER) % 24 END
"""

DATE_CHECK = """
WITH rebuilt AS (
  SELECT flight_id, flight_date,
         CASE WHEN flight_year <> '' AND regexp_full_match(flight_month, ' *[0-9]{1,9} *')
               AND regexp_full_match(day_of_month, ' *[0-9]{1,9} *')
              THEN printf('%s-%02d-%02d', flight_year, CAST(flight_month AS INTEGER), CAST(day_of_month AS INTEGER))
         END AS resurrect
  FROM flights_raw)
SELECT *, CAST(year(flight_date) AS INTEGER) AS ex_year, CAST(month(flight_date) AS INTEGER) AS ex_month,
       CAST(day(flight_date) AS INTEGER) AS ex_day,
       coalesce(resurrect = strftime(flight_date, '%Y-%m-%d'), false) AS dates_match
FROM rebuilt
"""

KEY_VIOLATIONS = """
SELECT flight_date, reporting_airline, flight_number, origin, count(*) AS n_rows, min(flight_id) AS first_flight_id,
       flight_date IS NULL OR reporting_airline IS NULL OR flight_number IS NULL OR origin IS NULL AS has_null,
       count(*) > 1 AS is_repeated
FROM flights_raw GROUP BY 1, 2, 3, 4 HAVING has_null OR is_repeated
"""

COMPLETED_STATUS = f"""{WITH_FLIGHTS}
SELECT flight_id, fl_date, unique_carrier, origin, dest, arr_delay, {_STATUS} AS flight_status FROM completed
"""

ON_TIME_SCORECARD = f"""{WITH_FLIGHTS}
SELECT *, 100 * on_time / nullif(flights, 0) AS on_time_pct
FROM (SELECT 'all' AS scope, {COUNTS} FROM flights UNION ALL SELECT 'completed', {COUNTS} FROM completed)
"""

STATUS_SHARE = f"""{WITH_FLIGHTS}
SELECT CASE WHEN cancelled THEN 'CANCELLED' WHEN diverted THEN 'DIVERTED' WHEN arr_delay IS NULL THEN 'UNKNOWN'
            ELSE {_STATUS} END AS flight_status,
       count(*) AS flights, count(*) / (SELECT count(*) FROM flights) AS share
FROM flights GROUP BY 1
"""

DAILY_ON_TIME = f"{WITH_FLIGHTS} SELECT fl_date, {COUNTS}, {RATE} FROM flights GROUP BY 1 ORDER BY 1 NULLS LAST"

CARRIER_ON_TIME = f"""{WITH_FLIGHTS}
SELECT *, CAST(rank() OVER (ORDER BY on_time_rate DESC) AS INTEGER) AS place
FROM (SELECT unique_carrier, {COUNTS}, {RATE} FROM flights GROUP BY 1) ORDER BY place
"""

ROUTE_PERFORMANCE = f"{WITH_FLIGHTS} SELECT origin, dest, {COUNTS}, {RATE}, {MEAN_DELAY} FROM flights GROUP BY 1, 2"

BEST_WORST_ROUTES = f"""{WITH_FLIGHTS},
routes AS (
  SELECT origin, dest, count(*) AS flights, {RATE} FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2)
SELECT 'best' AS ranking,
       CAST(row_number() OVER (ORDER BY on_time_rate DESC, flights DESC, origin, dest) AS INTEGER) AS place, *
FROM routes QUALIFY place <= 10
UNION ALL
SELECT 'worst', CAST(row_number() OVER (ORDER BY on_time_rate, flights DESC, origin, dest) AS INTEGER) AS place, *
FROM routes QUALIFY place <= 10
"""

DELAY_HEATMAP = f"""{WITH_FLIGHTS}
SELECT CAST(dayofweek(fl_date) + 1 AS INTEGER) AS day_of_week, {_DEPARTURE_HOUR} AS dep_hour,
       count(*) AS flights, {MEAN_DELAY}
FROM flights GROUP BY 1, 2
"""

CARRIER_DRILLDOWN = f"""{WITH_FLIGHTS}
SELECT CAST(3 - grouping(unique_carrier) - grouping(origin) - grouping(dest) AS INTEGER) AS depth,
       unique_carrier, origin, dest, {COUNTS}, {RATE}, {MEAN_DELAY}
FROM flights GROUP BY ROLLUP (unique_carrier, origin, dest) HAVING count(*) > 0
"""

DELAY_CAUSES = f"""
SELECT *, weather_minutes / nullif(carrier_minutes + weather_minutes + nas_minutes, 0) AS weather_share
FROM (
  SELECT CAST(strftime(flight_date, '%Y%m') AS INTEGER) AS part_month, count(*) AS flights,
         sum(coalesce({_parse_number_sql("carrier_delay")}, 0)) AS carrier_minutes,
         sum(coalesce({_parse_number_sql("weather_delay")}, 0)) AS weather_minutes,
         sum(coalesce({_parse_number_sql("nas_delay")}, 0)) AS nas_minutes,
         count(*) FILTER ({_parse_number_sql("weather_delay")} > 0) AS weather_flights
  FROM flights_raw GROUP BY 1)
"""

DASHBOARD_FILTER = f"""{WITH_FLIGHTS},
summer AS (SELECT * FROM flights WHERE fl_date BETWEEN DATE '2015-06-01' AND DATE '2015-08-31')
SELECT 'none' AS setting, {COUNTS}, {MEAN_DELAY} FROM flights
UNION ALL SELECT 'summer', {COUNTS}, {MEAN_DELAY} FROM summer
UNION ALL SELECT 'airlines', {COUNTS}, {MEAN_DELAY} FROM flights WHERE unique_carrier IN ('C01', 'C04')
UNION ALL SELECT 'routes', {COUNTS}, {MEAN_DELAY} FROM flights WHERE origin = 'QAA' AND dest IN ('QAB', 'QAC')
UNION ALL SELECT 'combined', {COUNTS}, {MEAN_DELAY} FROM summer
          WHERE unique_carrier IN ('C01', 'C04') AND origin = 'QAA'
"""

CHART_METRICS = f"""{WITH_FLIGHTS},
points(chart, dim1, dim2, arr_delay) AS (
  SELECT 'route', nullif(origin, ''), nullif(dest, ''), arr_delay FROM flights
  UNION ALL SELECT 'scorecard', NULL, NULL, arr_delay FROM flights
  UNION ALL SELECT 'status', {_STATUS}, NULL, arr_delay FROM flights
  UNION ALL SELECT 'daily', strftime(fl_date, '%Y-%m-%d'), NULL, arr_delay FROM flights
  UNION ALL SELECT 'carrier', nullif(unique_carrier, ''), NULL, arr_delay FROM flights
  UNION ALL SELECT 'heatmap', CAST(dayofweek(fl_date) + 1 AS VARCHAR), CAST({_DEPARTURE_HOUR} AS VARCHAR), arr_delay
            FROM flights)
SELECT chart, dim1, dim2, {COUNTS}, {RATE}, {MEAN_DELAY} FROM points GROUP BY 1, 2, 3
"""

MONTHLY_SUMMARY = f"""{WITH_FLIGHTS}
SELECT CAST(strftime(fl_date, '%Y%m') AS INTEGER) AS part_month, unique_carrier, {COUNTS}, {MEAN_DELAY}
FROM flights GROUP BY 1, 2
"""

FEATURE_PROFILE = WITH_FLIGHTS + " UNION ALL ".join(f"""
    SELECT '{column}' AS measure, count({column}) AS n, avg({column}) AS mean, stddev_samp({column}) AS std,
           min({column}) AS min_value, quantile_cont({column}, 0.25) AS p25, quantile_cont({column}, 0.5) AS p50,
           quantile_cont({column}, 0.75) AS p75, max({column}) AS max_value
    FROM completed
    """ for column in ("dep_delay", "taxi_out", "distance"))

DEP_DELAY_DENSITY = f"""{WITH_FLIGHTS},
spread AS (
  SELECT min(dep_delay) AS low, max(dep_delay) AS high, stddev_samp(dep_delay) * pow(count(dep_delay), -0.2) AS h
  FROM completed HAVING min(dep_delay) < max(dep_delay)),
grid AS (
  SELECT point_no, h, low - 2 * h + point_no * (high - low + 4 * h) / 99 AS x
  FROM (SELECT *, CAST(unnest(range(100)) AS INTEGER) AS point_no FROM spread)),
curve AS (
  SELECT point_no, x,
         (SELECT avg(exp(-0.5 * pow((x - dep_delay) / h, 2))) FROM completed) / (h * sqrt(2 * pi())) AS height
  FROM grid)
SELECT point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM curve
"""
