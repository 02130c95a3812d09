"""The results of ``tessera.plans.climate`` stated in plain SQL (DuckDB
dialect), used to test the Spark jobs."""

from tessera.plans.weather_sql import VALID_OBSERVATIONS

_DEPARTURES = """pairs AS (
  SELECT a.station_id, b.station_id AS neighbour_id
  FROM stations a JOIN stations b ON a.station_id <> b.station_id
  WHERE 2 * 6371 * asin(least(1, sqrt(
          pow(sin(radians(b.latitude - a.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100
),
compared AS (
  SELECT d.station_id, d.obs_date, d.value, o.station_id AS neighbour_id, o.value AS other
  FROM days d JOIN pairs p USING (station_id) JOIN days o ON o.station_id = p.neighbour_id AND o.obs_date = d.obs_date
),
departures AS (SELECT station_id, obs_date, any_value(value) - median(other) AS departure FROM compared GROUP BY ALL)"""

STATION_NEIGHBOUR_CHECK_SQL = f"""
WITH {VALID_OBSERVATIONS},
days AS (SELECT station_id, obs_date, avg(value) AS value FROM obs WHERE element = 'TMAX' GROUP BY ALL),
{_DEPARTURES}
SELECT station_id, n_neighbours, CAST(count(*) AS BIGINT) AS n_days, median(departure) AS median_departure, max(abs(departure)) AS max_departure
FROM departures JOIN (SELECT station_id, CAST(count(DISTINCT neighbour_id) AS BIGINT) AS n_neighbours FROM compared GROUP BY station_id) USING (station_id)
GROUP BY station_id, n_neighbours
"""

STATION_BREAK_YEARS_SQL = f"""
WITH {VALID_OBSERVATIONS},
days AS (SELECT station_id, obs_date, avg(value) AS value FROM obs WHERE element = 'TMAX' AND value BETWEEN -1000 AND 1000 GROUP BY ALL),
{_DEPARTURES},
yearly AS (SELECT station_id, year(obs_date) AS year, avg(departure) AS value FROM departures GROUP BY ALL),
sides AS (
  SELECT a.station_id, a.year, b.year >= a.year AS later, avg(b.value) AS mean, var_pop(b.value) * count(*) AS squares, count(*) AS n
  FROM yearly a JOIN yearly b ON a.station_id = b.station_id GROUP BY ALL
),
splits AS (
  SELECT e.station_id, e.year, e.n + l.n AS n_years, round(e.squares + l.squares, 6) AS unexplained, round(l.mean - e.mean, 6) AS shift
  FROM sides e JOIN sides l ON e.station_id = l.station_id AND e.year = l.year AND l.later AND NOT e.later
)
SELECT station_id, CAST(n_years AS BIGINT) AS n_years, CAST(year AS INTEGER) AS break_year, shift FROM splits WHERE n_years >= 3
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY unexplained, year) = 1
"""

STATION_TEMPERATURE_TRENDS_SQL = f"""
WITH {VALID_OBSERVATIONS},
yearly AS (SELECT station_id, element, year, avg(value) AS mean FROM temps GROUP BY ALL),
slopes AS (
  SELECT a.station_id, a.element, median((b.mean - a.mean) / (b.year - a.year)) AS trend
  FROM yearly a JOIN yearly b ON a.station_id = b.station_id AND a.element = b.element AND a.year < b.year GROUP BY ALL
)
SELECT station_id, element, min(year) AS first_year, max(year) AS last_year, CAST(count(*) AS BIGINT) AS n_years, any_value(trend) AS trend
FROM yearly JOIN slopes USING (station_id, element) GROUP BY station_id, element
"""

GRIDDED_TEMPERATURE_ANOMALIES_SQL = f"""
WITH {VALID_OBSERVATIONS},
placed AS (
  SELECT temps.*, month(obs_date) AS month, floor(latitude / 5) * 5 AS south, floor(longitude / 5) * 5 AS west
  FROM temps JOIN stations USING (station_id)
  WHERE value BETWEEN -1000 AND 1000 AND latitude IS NOT NULL AND longitude IS NOT NULL
),
anomalies AS (SELECT *, value - avg(value) OVER (PARTITION BY station_id, element, month) AS anomaly FROM placed),
of_stations AS (SELECT element, year, south, west, station_id, avg(anomaly) AS anomaly FROM anomalies GROUP BY ALL),
cells AS (SELECT element, year, south, west, avg(anomaly) AS anomaly, count(*) AS stations FROM of_stations GROUP BY ALL)
SELECT element, year, round(sum(anomaly * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))), 6) AS anomaly,
       CAST(count(*) AS BIGINT) AS n_cells, CAST(sum(stations) AS BIGINT) AS n_stations
FROM cells GROUP BY element, year
"""

REGION_ELEVATION_CLIMATE_SQL = f"""
WITH {VALID_OBSERVATIONS}
SELECT region, CAST(floor(elevation / 500) * 500 AS INTEGER) AS elevation_from, year, CAST(count(DISTINCT temps.station_id) AS BIGINT) AS n_stations,
       CAST(count(*) FILTER (WHERE element = 'TMIN') AS BIGINT) AS tmin_count, avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       CAST(count(*) FILTER (WHERE element = 'TMAX') AS BIGINT) AS tmax_count, avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM temps LEFT JOIN stations USING (station_id) GROUP BY region, elevation_from, year
"""
