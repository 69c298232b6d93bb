"""Reference SQL (DuckDB) for the readings and heat jobs.

These statements restate the reading, coercion, imputation, heat-index and
alert rules in another engine, over the landed tables registered as views
under their own names. The tests compare each job with its statement. They
rely on DuckDB's JSON functions, which are strict about cut-off and trailing
text but accept bare ``NaN`` tokens and repeated keys; the landed tables hold
neither, so on them the statements say exactly what the jobs compute.
"""

_NUMBER = r"'^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$'"


def _number(text: str) -> str:
    value = f"TRY_CAST(regexp_extract({text}, {_NUMBER}, 1) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({text}, {_NUMBER}) AND isfinite({value}) THEN {value} END)"


def _round2(x: str) -> str:
    return f"(CAST(printf('%.2f', {x}) AS DOUBLE) + 0e0)"


def _index(mode: str) -> str:
    t, r = "t_f", "humidity_pct"
    p = (
        f"(-42.379e0 + 2.04901523e0 * {t} + 10.14333127e0 * {r} + -0.22475541e0 * {t} * {r}"
        f" + -6.83783e-03 * ({t} * {t}) + -5.481717e-02 * ({r} * {r}) + 1.22874e-03 * ({t} * {t}) * {r}"
        f" + 8.5282e-04 * {t} * ({r} * {r}) + -1.99e-06 * ({t} * {t}) * ({r} * {r}))"
    )
    s = f"(1.1e0 * {t} - 10.3e0 + 0.047e0 * {r})"
    humid = f"(87e0 * {t})" if mode == "compat" else f"(87e0 - {t})"
    value = (
        f"CASE WHEN {t} IS NULL OR {r} IS NULL THEN NULL WHEN {s} < 80e0 THEN {s} "
        f"WHEN {t} >= 80e0 AND {t} <= 112e0 AND {r} <= 13e0 THEN {p} - (3.25e0 - 0.25e0 * {r}) * sqrt((17e0 - abs({t} - 95e0)) / 17e0) "
        f"WHEN {t} >= 80e0 AND {t} <= 87e0 AND {r} > 85e0 THEN {p} + 0.02e0 * ({r} - 85e0) * {humid} "
        f"ELSE {p} END"
    )
    return _round2(f"(({value}) - 32e0) * 5e0 / 9e0")


def _alert(h: str, mode: str) -> str:
    if mode == "compat":
        bands = (
            f"WHEN {h} >= 27.1e0 AND {h} <= 32e0 THEN 'CAUTELA' WHEN {h} >= 32.1e0 AND {h} <= 41e0 THEN 'CAUTELA EXTREMA' "
            f"WHEN {h} >= 41.1e0 AND {h} <= 54e0 THEN 'PERIGO' WHEN {h} > 54e0 THEN 'PERIGO EXTREMO' ELSE 'N/A'"
        )
    else:
        bands = (
            f"WHEN {h} <= 32e0 THEN 'CAUTELA' WHEN {h} <= 41e0 THEN 'CAUTELA EXTREMA' "
            f"WHEN {h} <= 54e0 THEN 'PERIGO' ELSE 'PERIGO EXTREMO'"
        )
    return f"(CASE WHEN {h} IS NULL OR isnan({h}) THEN 'N/A' WHEN {h} <= 27e0 THEN 'NORMAL' {bands} END)"


# One reading per station-day: element 0 of the latest usable answer.
STATION_DAY_READINGS_SQL = """
SELECT station_code, request_day AS obs_day, fetch_id,
       body->'$[0]'->>'TEMP_MED' AS temp_mean, body->'$[0]'->>'TEMP_MIN' AS temp_min,
       body->'$[0]'->>'TEMP_MAX' AS temp_max, body->'$[0]'->>'UMID_MED' AS humidity,
       body->'$[0]'->>'DT_MEDICAO' AS obs_date_text, body->'$[0]'->>'DC_NOME' AS station_name
FROM daily_fetches
WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
  AND json_array_length(body) > 0 AND json_type(body, '$[0]') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY station_code, request_day ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def _heat_sql(mode: str) -> str:
    return f"""
WITH readings AS ({STATION_DAY_READINGS_SQL}),
numbers AS (
  SELECT *, {_number('temp_mean')} AS mean_raw, {_number('temp_min')} AS lo, {_number('temp_max')} AS hi,
         {_number('humidity')} AS humidity_pct
  FROM readings
),
filled AS (
  SELECT *, temp_mean IS NULL AND lo IS NOT NULL AND hi IS NOT NULL AS imputed,
         CASE WHEN temp_mean IS NULL AND lo IS NOT NULL AND hi IS NOT NULL THEN {_round2('(hi + lo) / 2e0')} ELSE mean_raw END AS temp_mean_c
  FROM numbers
),
heat AS (
  SELECT *, {_index(mode)} AS heat_index_c
  FROM (SELECT *, temp_mean_c * 9e0 / 5e0 + 32e0 AS t_f FROM filled)
)
SELECT *, {_alert('heat_index_c', mode)} AS alert FROM heat
"""


# Heat index and alert of every station-day reading, in each mode.
STATION_DAY_HEAT_SQL = _heat_sql("compat")
STATION_DAY_HEAT_CORRECTED_SQL = _heat_sql("corrected")

HEAT_INDEX_SQL = f"SELECT station_code, obs_day, heat_index_c FROM ({STATION_DAY_HEAT_SQL})"
HEAT_INDEX_CORRECTED_SQL = f"SELECT station_code, obs_day, heat_index_c FROM ({STATION_DAY_HEAT_CORRECTED_SQL})"
HEAT_ALERTS_SQL = f"SELECT station_code, obs_day, heat_index_c, alert FROM ({STATION_DAY_HEAT_SQL})"
HEAT_ALERTS_CORRECTED_SQL = f"SELECT station_code, obs_day, heat_index_c, alert FROM ({STATION_DAY_HEAT_CORRECTED_SQL})"

# Readings per formula case.
HEAT_REGIME_COUNTS_SQL = f"""
SELECT CASE WHEN temp_mean_c IS NULL OR humidity_pct IS NULL THEN 'none'
            WHEN 1.1e0 * t_f - 10.3e0 + 0.047e0 * humidity_pct < 80e0 THEN 'simple'
            WHEN t_f >= 80e0 AND t_f <= 112e0 AND humidity_pct <= 13e0 THEN 'dry'
            WHEN t_f >= 80e0 AND t_f <= 87e0 AND humidity_pct > 85e0 THEN 'humid'
            ELSE 'regression' END AS regime,
       count(*)::BIGINT AS readings
FROM ({STATION_DAY_HEAT_SQL})
GROUP BY 1
"""

# The state PE report for the day before 2024-01-16 12:00 UTC in Sao Paulo.
STATE_DAILY_REPORT_SQL = f"""
SELECT c.station_code, c.station_type, h.station_name, h.obs_day, h.temp_mean_c, h.humidity_pct, h.heat_index_c, h.alert
FROM station_catalog c
JOIN ({STATION_DAY_HEAT_SQL}) h ON h.station_code = c.station_code
WHERE c.state = 'PE'
  AND h.obs_day = CAST(timezone('America/Sao_Paulo', TIMESTAMPTZ '2024-01-16 12:00:00+00') AS DATE) - 1
"""

STATE_DAILY_REPORT_CORRECTED_SQL = STATE_DAILY_REPORT_SQL.replace(STATION_DAY_HEAT_SQL, STATION_DAY_HEAT_CORRECTED_SQL)

# First reading texts, as the readings job returns them.
FIRST_READINGS_SQL = STATION_DAY_READINGS_SQL

_HOME_STATES = """
SELECT station_code, arg_min(st, (-n, st)) AS state
FROM (SELECT station_code, upper(trim(state, ' \t\n\r\f' || chr(11))) AS st, count(*) AS n
      FROM station_catalog WHERE state IS NOT NULL GROUP BY 1, 2)
GROUP BY station_code
"""

# Stations per home state, day and alert.
ALERT_COUNTS_BY_STATE_DAY_SQL = f"""
SELECT s.state, h.obs_day, h.alert, count(*)::BIGINT AS stations
FROM ({STATION_DAY_HEAT_SQL}) h LEFT JOIN ({_HOME_STATES}) s USING (station_code)
GROUP BY 1, 2, 3
"""

# Missing, filled and unfillable means per home state.
IMPUTATION_BY_STATE_SQL = f"""
SELECT s.state, count(*)::BIGINT AS readings,
       count_if(h.temp_mean IS NULL)::BIGINT AS mean_missing,
       count_if(h.imputed)::BIGINT AS imputed,
       count_if(h.temp_mean IS NULL AND NOT h.imputed)::BIGINT AS not_imputable,
       count_if(h.temp_mean IS NOT NULL AND h.mean_raw IS NULL)::BIGINT AS mean_junk
FROM ({STATION_DAY_HEAT_SQL}) h LEFT JOIN ({_HOME_STATES}) s USING (station_code)
GROUP BY 1
"""

# Monthly heat summary per station.
STATION_MONTHLY_SQL = f"""
SELECT station_code, CAST(date_trunc('month', obs_day) AS DATE) AS month,
       count(*)::BIGINT AS reading_days, count(heat_index_c)::BIGINT AS index_days,
       avg(heat_index_c) AS avg_heat_index_c, max(heat_index_c) AS max_heat_index_c,
       count_if(alert IN ('PERIGO', 'PERIGO EXTREMO'))::BIGINT AS danger_days,
       count_if(imputed)::BIGINT AS imputed_days
FROM ({STATION_DAY_HEAT_SQL})
GROUP BY 1, 2
"""

# The ten hottest station-days of each home state.
HOTTEST_TOP_TEN_SQL = f"""
SELECT * FROM (
  SELECT s.state, CAST(row_number() OVER (PARTITION BY s.state ORDER BY h.heat_index_c DESC, h.station_code, h.obs_day) AS INTEGER) AS rank,
         h.station_code, h.obs_day, h.heat_index_c, h.alert
  FROM ({STATION_DAY_HEAT_SQL}) h JOIN ({_HOME_STATES}) s USING (station_code)
  WHERE h.heat_index_c IS NOT NULL AND s.state IS NOT NULL
) WHERE rank <= 10
"""

# Changes of a station's alert between consecutive reported days.
ALERT_TRANSITIONS_SQL = f"""
SELECT station_code, obs_day, alert, prev_day, prev_alert, CAST(obs_day - prev_day AS INTEGER) AS gap_days
FROM (
  SELECT station_code, obs_day, alert,
         lag(obs_day) OVER (PARTITION BY station_code ORDER BY obs_day) AS prev_day,
         lag(alert) OVER (PARTITION BY station_code ORDER BY obs_day) AS prev_alert
  FROM ({STATION_DAY_HEAT_SQL})
) WHERE prev_day IS NOT NULL AND alert <> prev_alert
"""

# Every request with its outcome.
FETCH_OUTCOMES_SQL = """
SELECT fetch_id, station_code, request_day, http_status,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'fetch_failed'
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'bad_body'
            WHEN json_array_length(body) = 0 OR json_type(body, '$[0]') <> 'OBJECT' THEN 'no_reading'
            ELSE 'usable' END AS outcome
FROM daily_fetches
"""

# Requests, outcomes, stations and arrival span per producer run.
FETCH_RUN_SUMMARY_SQL = f"""
SELECT o.run_id, count(*)::BIGINT AS fetches,
       count_if(outcome = 'usable')::BIGINT AS usable, count_if(outcome = 'fetch_failed')::BIGINT AS fetch_failed,
       count_if(outcome = 'bad_body')::BIGINT AS bad_body, count_if(outcome = 'no_reading')::BIGINT AS no_reading,
       count(DISTINCT o.station_code)::BIGINT AS stations,
       min(o.fetched_at) AS first_fetched_at, max(o.fetched_at) AS last_fetched_at
FROM (SELECT f.*, x.outcome FROM daily_fetches f JOIN ({FETCH_OUTCOMES_SQL}) x USING (fetch_id)) o
GROUP BY o.run_id
"""

# Listed PE stations with readings but no device.
UNROUTED_PE_STATIONS_SQL = f"""
SELECT station_code, count(*)::BIGINT AS reading_days, max(obs_day) AS last_day
FROM ({STATION_DAY_READINGS_SQL}) r
WHERE station_code IN (SELECT station_code FROM station_catalog WHERE state = 'PE')
  AND station_code NOT IN (SELECT station_code FROM device_registry)
GROUP BY station_code
"""

# Both formulas on every reading with an index, and their differences.
AUDIT_SQL = f"""
SELECT a.station_code, a.obs_day, a.heat_index_c AS compat_c, b.heat_index_c AS corrected_c,
       a.heat_index_c - b.heat_index_c AS difference_c, a.alert AS compat_alert, b.alert AS corrected_alert,
       a.alert <> b.alert AS alert_changed
FROM ({STATION_DAY_HEAT_SQL}) a JOIN ({STATION_DAY_HEAT_CORRECTED_SQL}) b USING (station_code, obs_day)
WHERE a.heat_index_c IS NOT NULL
"""

# Readings whose index or alert changes when corrected.
DIFFERENCES_SQL = f"""
SELECT a.station_code, a.obs_day, a.temp_mean_c, a.humidity_pct, a.heat_index_c AS compat_c, b.heat_index_c AS corrected_c,
       a.heat_index_c - b.heat_index_c AS difference_c, a.alert AS compat_alert, b.alert AS corrected_alert
FROM ({STATION_DAY_HEAT_SQL}) a JOIN ({STATION_DAY_HEAT_CORRECTED_SQL}) b USING (station_code, obs_day)
WHERE a.heat_index_c IS NOT NULL AND (a.heat_index_c <> b.heat_index_c OR a.alert <> b.alert)
"""

# Filled means and flags of every reading.
IMPUTED_MEANS_SQL = f"""
SELECT station_code, obs_day, temp_mean_c, imputed, temp_mean IS NULL AND NOT imputed AS imputable_failed
FROM ({STATION_DAY_HEAT_SQL})
"""

# Mean, minimum and maximum in degrees Fahrenheit.
FAHRENHEIT_SQL = f"""
SELECT station_code, obs_day, temp_mean_c * 9e0 / 5e0 + 32e0 AS temp_mean_f,
       lo * 9e0 / 5e0 + 32e0 AS temp_min_f, hi * 9e0 / 5e0 + 32e0 AS temp_max_f
FROM ({STATION_DAY_HEAT_SQL})
"""

# The PE report for every day, one row per listed station and day.
STATE_BACKFILL_SQL = f"""
SELECT station_code, obs_day, station_name, temp_mean_c, humidity_pct, heat_index_c, alert
FROM ({STATION_DAY_HEAT_SQL})
WHERE station_code IN (SELECT station_code FROM station_catalog WHERE state = 'PE')
"""
