"""The weather results stated in plain SQL over the raw ``weather_obs``
table (DuckDB dialect), used to test the Spark jobs in ``weather``."""

VALID_OBSERVATIONS = r"""
obs AS (
  SELECT trim(station_id) AS station_id,
         CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date,
         CAST(year(try_strptime(obs_date, '%Y%m%d')) AS INTEGER) AS year,
         trim(element) AS element,
         TRY_CAST(trim(value) AS DOUBLE) AS value,
         m_flag, q_flag, s_flag, obs_time, ingested_at
  FROM weather_obs
  WHERE trim(station_id) <> ''
    AND regexp_full_match(obs_date, '[0-9]{8}')
    AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
    AND regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?')
),
temps AS (SELECT * FROM obs WHERE element IN ('TMIN', 'TMAX'))
"""

_MEANS = """avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax"""

_SUMS = """coalesce(sum(value) FILTER (WHERE element = 'TMIN'), 0.0) AS tmin_sum,
       CAST(count(*) FILTER (WHERE element = 'TMIN') AS BIGINT) AS tmin_count,
       coalesce(sum(value) FILTER (WHERE element = 'TMAX'), 0.0) AS tmax_sum,
       CAST(count(*) FILTER (WHERE element = 'TMAX') AS BIGINT) AS tmax_count"""


def _with(body: str) -> str:
    return f"WITH {VALID_OBSERVATIONS}\n{body}"


OBSERVATIONS_INGEST_SQL = _with(
    "SELECT station_id, obs_date, year, element, value, m_flag, q_flag, s_flag, obs_time, "
    "timezone('UTC', ingested_at) AS ingested_at FROM obs"
)
SELECT_ELEMENTS_SQL = _with("SELECT station_id, obs_date, element, value FROM temps")
ELEMENT_MEAN_SQL = _with(
    "SELECT station_id, avg(value) AS mean_value, CAST(count(*) AS BIGINT) AS n_readings "
    "FROM obs WHERE element = 'TMAX' GROUP BY station_id"
)
STATION_TMAX_MEANS_SQL = _with(
    "SELECT station_id, avg(value) AS mean_tmax FROM obs WHERE element = 'TMAX' GROUP BY station_id"
)
STATION_MEANS_SQL = _with(f"SELECT station_id, {_MEANS} FROM temps GROUP BY station_id")
STATION_PAIRED_MEANS_SQL = _with(
    f"SELECT * FROM (SELECT station_id, {_MEANS} FROM temps GROUP BY station_id) "
    "WHERE mean_tmin IS NOT NULL AND mean_tmax IS NOT NULL"
)
STATION_SUMMARIES_SQL = _with(f"SELECT station_id, {_SUMS} FROM temps GROUP BY station_id")
STATION_YEAR_SUMMARIES_SQL = _with(f"SELECT station_id, year, {_SUMS} FROM temps GROUP BY station_id, year")
MERGED_STATION_SUMMARIES_SQL = _with(
    f"""SELECT station_id, tmin_sum, tmin_count, tmax_sum, tmax_count,
       CASE WHEN tmin_count = 0 THEN NULL ELSE tmin_sum / tmin_count END AS mean_tmin,
       CASE WHEN tmax_count = 0 THEN NULL ELSE tmax_sum / tmax_count END AS mean_tmax
FROM (SELECT station_id, {_SUMS} FROM temps GROUP BY station_id)"""
)
YEARLY_MEANS_SQL = _with(f"SELECT station_id, year, {_MEANS} FROM temps GROUP BY station_id, year")
STATION_SERIES_SQL = _with(
    f"""SELECT station_id,
       list(struct_pack(year := year, mean_tmin := mean_tmin, mean_tmax := mean_tmax) ORDER BY year) AS series
FROM (SELECT station_id, year, {_MEANS} FROM temps GROUP BY station_id, year)
GROUP BY station_id"""
)
SORT_WITHIN_STATION_SQL = _with("SELECT station_id, year, element, value FROM temps")
TOP_STATIONS_BY_TMAX_SQL = _with(
    """SELECT position, station_id, mean_tmax FROM (
  SELECT CAST(row_number() OVER (ORDER BY mean_tmax DESC, station_id) AS INTEGER) AS position,
         station_id, mean_tmax
  FROM (SELECT station_id, avg(value) AS mean_tmax FROM obs WHERE element = 'TMAX' GROUP BY station_id))
WHERE position <= 100"""
)
STATION_YEARLY_MEANS_SORTED_SQL = _with(
    f"""SELECT CAST(row_number() OVER (ORDER BY station_id, year) AS BIGINT) AS position,
       station_id, year, mean_tmin, mean_tmax
FROM (SELECT station_id, year, {_MEANS} FROM temps GROUP BY station_id, year)"""
)
STATION_MEANS_CORRECTED_SQL = _with(
    f"""SELECT station_id, {_MEANS}
FROM (SELECT station_id, obs_date, element,
             arg_max(value, struct_pack(t := ingested_at, v := value)) AS value
      FROM temps GROUP BY station_id, obs_date, element)
GROUP BY station_id"""
)
STATION_ELEMENT_COVERAGE_SQL = _with(
    """SELECT station_id, year,
       CAST(sum(has_tmin) AS BIGINT) AS tmin_days,
       CAST(sum(has_tmax) AS BIGINT) AS tmax_days,
       CAST(sum(has_tmin * has_tmax) AS BIGINT) AS both_days,
       CAST(date_diff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) AS INTEGER) AS days_in_year,
       sum(has_tmin * has_tmax) / date_diff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) AS both_share
FROM (SELECT station_id, year, obs_date,
             max(CAST(element = 'TMIN' AS INTEGER)) AS has_tmin,
             max(CAST(element = 'TMAX' AS INTEGER)) AS has_tmax
      FROM temps GROUP BY station_id, year, obs_date)
GROUP BY station_id, year"""
)
