"""The trip reports in DuckDB SQL over ``bike_trips``."""

TRIP_MINUTES = """
SELECT bikeid, starttime, tripduration / 60 AS duration_trip_minutes FROM bike_trips WHERE tripduration IS NOT NULL
"""

TIMED_TRIPS = "SELECT * EXCLUDE (stoptime, end_station_id) FROM bike_trips WHERE tripduration IS NOT NULL"

PREVIEW_OF_MALE_RIDERS = f"""
SELECT * FROM (
  {TIMED_TRIPS}
  ORDER BY starttime, tripduration, start_station_id, start_station_name, end_station_name, bikeid, usertype,
           birth_year, gender
  LIMIT 200)
WHERE gender = 'male'
"""

TRIPS_BY_GENDER = """
SELECT gender, count(*) AS trips, (SELECT count(*) FROM bike_trips) AS total_trips FROM bike_trips GROUP BY 1
"""

_WITH_VISITS = """
WITH ends(station_id, station_name, visited_at) AS (
  SELECT start_station_id, start_station_name, starttime FROM bike_trips
  UNION ALL SELECT end_station_id, end_station_name, stoptime FROM bike_trips),
visits AS (SELECT * FROM ends WHERE station_name IS NOT NULL)
"""

STATION_NAME_WORDS = f"""{_WITH_VISITS}
SELECT *, replace(station_name, ' at ', ' ') AS clean_name, string_split(clean_name, ' ') AS words
FROM (SELECT DISTINCT station_id, station_name FROM visits)
"""

STATION_OPENING_YEARS = f"""{_WITH_VISITS}
SELECT station_id, CAST(min(visited_at) AS DATE) AS first_used_on,
       CAST(year(min(visited_at)) AS INTEGER) AS opening_year
FROM visits WHERE station_id IS NOT NULL GROUP BY 1
"""

STATION_INSTALLATION_YEARS = """
SELECT *, CAST(year(installation_date) AS INTEGER) AS installation_year FROM bike_stations
"""

TRIP_MINUTES_WITH_MONTH = """
SELECT bikeid, starttime, start_station_name, usertype, tripduration / 60 AS duration_trip_minutes,
       CAST(strftime(starttime, '%Y%m') AS INTEGER) AS part_month
FROM bike_trips WHERE tripduration IS NOT NULL
"""

RIDING_TIME_BY_STATION = """
SELECT start_station_id, CAST(sum(tripduration) AS BIGINT) AS total_seconds, max(tripduration) AS longest_seconds
FROM bike_trips WHERE tripduration IS NOT NULL GROUP BY 1
"""
