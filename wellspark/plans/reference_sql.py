"""Reference SQL: what some jobs return, stated in DuckDB SQL over the raw tables.

Tests run each statement in DuckDB with every table registered as a view under
its own name, and compare the rows with the Spark job's.  The statements are
written from the rules, not from the Spark code, so they check the rules.  The
helpers below only spell shared rules (trimming, folding, dates, numbers) once.
"""

from __future__ import annotations

WS = r"[\s\p{Z}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def fold(x: str) -> str:
    inner = f"regexp_replace(translate(strip_accents(lower({x})), 'ºª²³¹', 'oa231'), '{WS}+', ' ', 'g')"
    return trim(inner)


def ident(x: str) -> str:
    return f"nullif(upper({trim(x)}), '')"


def blank_null(x: str) -> str:
    return f"nullif({trim(x)}, '')"


def date(x: str) -> str:
    t = trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') "
        f"THEN try_strptime({t}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN try_strptime({t}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END"
    )


def locale(x: str) -> str:
    t = trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9.]*[0-9][0-9.]*,[0-9]+') "
        f"THEN CAST(replace(replace({t}, '.', ''), ',', '.') AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST({t} AS DOUBLE) END"
    )


def grouped(x: str) -> str:
    t = trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[1-9][0-9]{{0,2}}([.][0-9]{{3}})+(,[0-9]+)?') "
        f"THEN CAST(replace(replace({t}, '.', ''), ',', '.') AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?[0-9]+([.,][0-9]+)?') THEN CAST(replace({t}, ',', '.') AS DOUBLE) END"
    )


def token(x: str, signed: bool) -> str:
    sign = "[+-]?" if signed else ""
    return f"nullif(regexp_extract({x}, '{sign}[0-9.,]*[0-9][0-9.,]*'), '')"


PARSE_LOCALE_NUMBERS = f"""
SELECT sheet_id, "row", {locale('volume_bombeado')} AS value FROM pumping_log
"""

PUMPED_TYPED = f"""
WITH r AS (
  SELECT p.*, u.uploaded_at, u.file_name, s.sheet_name
  FROM pumping_log p JOIN sheets s USING (sheet_id) JOIN uploads u USING (upload_id)
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY data, poco, hidrometro_manha, hidrometro_tarde, volume_bombeado
      ORDER BY uploaded_at, sheet_id, "row") AS rn
    FROM r) WHERE rn = 1
)
SELECT sheet_id, "row", file_name, sheet_name, {date('data')} AS ts, {ident('poco')} AS well,
  {locale('volume_bombeado')} AS volume,
  {locale('hidrometro_manha')} AS meter_am_val,
  CASE WHEN {locale('hidrometro_manha')} IS NOT NULL THEN NULL
       WHEN coalesce({trim('hidrometro_manha')}, '') = '' THEN 'Não medido'
       ELSE {trim('hidrometro_manha')} END AS meter_am_status,
  {locale('hidrometro_tarde')} AS meter_pm_val,
  CASE WHEN {locale('hidrometro_tarde')} IS NOT NULL THEN NULL
       WHEN coalesce({trim('hidrometro_tarde')}, '') = '' THEN 'Não medido'
       ELSE {trim('hidrometro_tarde')} END AS meter_pm_status
FROM kept
"""

LOAD_PUMPED = f"""
SELECT * FROM ({PUMPED_TYPED}) WHERE ts IS NOT NULL AND well IS NOT NULL
"""

VOLUME_BY_POINT = f"""
SELECT ts, well, coalesce(sum(volume), 0) AS volume
FROM ({LOAD_PUMPED}) WHERE {fold('well')} <> 'acumulado'
GROUP BY ts, well
"""

def _volume_report(load_sql: str, key: str) -> str:
    return f"""
WITH p AS ({load_sql}),
b AS (SELECT CAST(max(ts) AS DATE) AS l, CAST(min(ts) AS DATE) AS e FROM p),
per AS (SELECT greatest(CAST(l - INTERVAL 1 MONTH AS DATE), e) AS s, l FROM b),
rows AS (SELECT p.* FROM p, per WHERE p.ts >= CAST(per.s AS TIMESTAMP) AND p.ts < CAST(per.l + 1 AS TIMESTAMP)),
chosen AS (SELECT DISTINCT {key} FROM p WHERE {fold(key)} <> 'acumulado' ORDER BY {key} LIMIT 12),
per_key AS (
  SELECT ts, {key} AS series, 'well' AS source, coalesce(sum(volume), 0) AS volume
  FROM rows WHERE {key} IN (SELECT {key} FROM chosen) GROUP BY ts, {key}),
reported AS (
  SELECT ts, 'CUMULATIVE' AS series, 'reported' AS source, coalesce(sum(volume), 0) AS volume
  FROM rows WHERE {fold(key)} = 'acumulado' GROUP BY ts),
computed AS (
  SELECT ts, 'CUMULATIVE' AS series, 'computed' AS source,
    sum(total) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume
  FROM (SELECT ts, sum(volume) AS total FROM per_key GROUP BY ts)
  WHERE NOT EXISTS (SELECT 1 FROM reported))
SELECT * FROM per_key UNION ALL SELECT * FROM reported UNION ALL SELECT * FROM computed
"""


PUMPED_REPORT = _volume_report(LOAD_PUMPED, "well")

SPLIT_LEVEL_READINGS = f"""
WITH m AS (
  SELECT sheet_id, "row", 'na' AS measure, na AS text FROM level_readings
  UNION ALL SELECT sheet_id, "row", 'no', "no" FROM level_readings
  UNION ALL SELECT sheet_id, "row", 'fl', fl FROM level_readings
), t AS (SELECT *, {trim('text')} AS tt, {fold('text')} AS f, {grouped('text')} AS num FROM m)
SELECT sheet_id, "row", measure,
  CASE WHEN tt IS NULL OR tt IN ('', '-') THEN NULL ELSE num END AS value,
  CASE WHEN tt IS NULL OR tt IN ('', '-') THEN NULL
       WHEN f IN ('nm', 'n m', 'nao medido') THEN 'Não medido'
       WHEN num IS NOT NULL THEN NULL
       WHEN f LIKE '%odor%' THEN 'Odor'
       WHEN f LIKE '%oleos%' THEN 'Oleoso'
       WHEN f LIKE '%pelicul%' THEN 'Pelicula'
       WHEN f LIKE '%iridescen%' THEN 'Iridescencia'
       WHEN f LIKE '%seco%' THEN 'Seco'
       ELSE tt END AS status
FROM t
"""

CONVERT_UNIT_READINGS = f"""
SELECT sheet_id, "row",
  CASE WHEN {fold('leitura')} LIKE '%ms%' THEN {locale(token('leitura', True))} * 1000
       ELSE {locale(token('leitura', True))} END AS value
FROM field_readings
"""

PARSE_LAB_RESULTS = f"""
SELECT sheet_id, "row", {blank_null('resultado')} AS result_text, {grouped(token('resultado', False))} AS value
FROM lab_results
"""

LOAD_LAB_RESULTS = f"""
SELECT sheet_id, "row", {date('data_coleta')} AS ts, {trim('parametro')} AS parameter,
  {blank_null('resultado')} AS result_text, {grouped(token('resultado', False))} AS value,
  {trim('n_amostra')} AS sample_no, upper({trim('amostra_id')}) AS sample_id,
  {blank_null('metodo')} AS method, {blank_null('unidade')} AS unit, {blank_null('cas')} AS cas
FROM lab_results
WHERE {date('data_coleta')} IS NOT NULL AND coalesce({trim('parametro')}, '') <> ''
"""

FILTER_LAB_RESULTS = f"""
SELECT sheet_id, "row", ts, parameter, sample_id, value, unit
FROM ({LOAD_LAB_RESULTS}) WHERE unit IS NULL OR lower({trim('unit')}) <> 'no unit'
"""

LAB_PIVOT = f"""
SELECT ts, parameter, avg(value) AS mean FROM ({FILTER_LAB_RESULTS})
WHERE value IS NOT NULL GROUP BY ts, parameter
"""


def _combine(d: str, h: str) -> str:
    t = trim(h)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
        f"AND try_strptime({t}, ['%H:%M:%S', '%H:%M']) IS NOT NULL "
        f"THEN CAST(CAST({d} AS DATE) AS TIMESTAMP) + (try_strptime({t}, ['%H:%M:%S', '%H:%M']) - TIMESTAMP '1900-01-01') "
        f"ELSE {d} END"
    )


COMBINE_DATE_TIME = f"""
SELECT sheet_id, "row", {_combine(date('data'), 'hora')} AS ts
FROM field_readings WHERE {date('data')} IS NOT NULL
"""

LOAD_FIELD_READINGS = f"""
WITH t AS (
  SELECT sheet_id, "row", {_combine(date('data'), 'hora')} AS ts, {ident('ponto')} AS point,
    {trim(f"regexp_replace(parametro, '{WS}+', ' ', 'g')")} AS parameter,
    CASE WHEN {fold('leitura')} LIKE '%ms%' THEN {locale(token('leitura', True))} * 1000
         ELSE {locale(token('leitura', True))} END AS value,
    {blank_null('leitura')} AS lt
  FROM field_readings)
SELECT sheet_id, "row", ts, point, parameter, value, CASE WHEN value IS NULL THEN lt END AS status
FROM t WHERE ts IS NOT NULL AND point IS NOT NULL
"""

INSITU_BY_POINT = f"""
SELECT ts, point, avg(value) AS mean FROM ({LOAD_FIELD_READINGS})
WHERE lower({trim('parameter')}) = 'ph' AND value IS NOT NULL GROUP BY ts, point
"""

CLASSIFY_INSITU_SCOPE = f"""
SELECT sheet_id,
  CASE WHEN count(*) FILTER (WHERE coalesce({fold('ponto')}, '') <> ''
         AND {fold('ponto')} NOT IN ('entrada', 'saida', 'geral', 'acumulado', 'media', 'total')) = 0
       THEN 'general' ELSE 'points' END AS scope
FROM field_readings GROUP BY sheet_id
"""

LEVELS_DATED = f"""
WITH r AS (
  SELECT l.*, u.uploaded_at FROM level_readings l JOIN sheets s USING (sheet_id) JOIN uploads u USING (upload_id)
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY data, poco, na, "no", fl, status, observacao ORDER BY uploaded_at, sheet_id, "row") AS rn
    FROM r) WHERE rn = 1
)
SELECT *, {date('data')} AS ts FROM kept WHERE {date('data')} IS NOT NULL
"""

_ENTRY = f"(coalesce({trim('na')}, '') <> '' OR coalesce({trim('no')}, '') <> '' OR coalesce({trim('fl')}, '') <> '')"

CAMPAIGN_SUMMARY = f"""
SELECT min(ts) AS first_ts, max(ts) AS last_ts,
  CAST((year(max(ts)) * 12 + month(max(ts))) - (year(min(ts)) * 12 + month(min(ts))) + 1 AS BIGINT) AS months_spanned,
  CAST(count(*) FILTER (WHERE {_ENTRY}) AS BIGINT) AS samples
FROM ({LEVELS_DATED})
"""

SAMPLES_BY_MONTH = f"""
SELECT strftime(ts, '%Y-%m') AS month, CAST(count(*) FILTER (WHERE {_ENTRY}) AS BIGINT) AS samples
FROM ({LEVELS_DATED}) GROUP BY 1
"""

WELL_TYPE_COUNTS = f"""
SELECT substring(w, 1, 2) AS prefix, CAST(count(*) AS BIGINT) AS wells
FROM (SELECT DISTINCT upper({trim('poco')}) AS w FROM level_readings) WHERE w <> '' GROUP BY 1
"""

TAG_WELL_TYPE = f"""
SELECT w AS well, substring(w, 1, 2) AS prefix,
  CASE WHEN w IS NULL THEN 'UNK'
       WHEN regexp_matches(w, '^[[:alpha:]]{{2}}[-_ ]?[0-9]') THEN substring(w, 1, 2)
       ELSE 'PONTO' END AS strict_type
FROM (SELECT DISTINCT upper({trim('poco')}) AS w FROM level_readings)
"""

CARRY_STATUS_FORWARD = f"""
WITH k AS (
  SELECT r.*, {ident('poco')} AS well FROM ({LEVELS_DATED}) r WHERE {ident('poco')} IS NOT NULL
), s AS (
  SELECT sheet_id, "row", well, ts,
    {grouped('na')} AS na_v, {grouped('"no"')} AS no_v, {grouped('fl')} AS fl_v,
    na, "no", fl
  FROM k
), rem AS (
  SELECT s.*,
    {{REMARK_na}} AS na_r, {{REMARK_no}} AS no_r, {{REMARK_fl}} AS fl_r
  FROM s
)
SELECT sheet_id, "row",
  coalesce(na_r, CASE WHEN na_v IS NULL THEN last_value(na_r IGNORE NULLS) OVER w END) AS na_status,
  coalesce(no_r, CASE WHEN no_v IS NULL THEN last_value(no_r IGNORE NULLS) OVER w END) AS no_status,
  coalesce(fl_r, CASE WHEN fl_v IS NULL THEN last_value(fl_r IGNORE NULLS) OVER w END) AS fl_status
FROM rem
WINDOW w AS (PARTITION BY well ORDER BY ts, sheet_id, "row" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _remark(x: str) -> str:
    t, f = trim(x), fold(x)
    return (
        f"CASE WHEN {t} IS NULL OR {t} IN ('', '-') THEN NULL "
        f"WHEN {f} IN ('nm', 'n m', 'nao medido') THEN 'Não medido' "
        f"WHEN {grouped(x)} IS NOT NULL THEN NULL "
        f"WHEN {f} LIKE '%odor%' THEN 'Odor' WHEN {f} LIKE '%oleos%' THEN 'Oleoso' "
        f"WHEN {f} LIKE '%pelicul%' THEN 'Pelicula' WHEN {f} LIKE '%iridescen%' THEN 'Iridescencia' "
        f"WHEN {f} LIKE '%seco%' THEN 'Seco' ELSE {t} END"
    )


CARRY_STATUS_FORWARD = (
    CARRY_STATUS_FORWARD.replace("{REMARK_na}", _remark("na"))
    .replace("{REMARK_no}", _remark('"no"'))
    .replace("{REMARK_fl}", _remark("fl"))
)

EXCLUDE_SUMMARY_ROWS = f"""
SELECT 'pumped' AS source, sheet_id, "row", ts, well AS id FROM ({LOAD_PUMPED})
WHERE NOT list_contains(string_split_regex({fold('well')}, '[^a-z0-9]+'), 'acumulado')
UNION ALL
SELECT 'field', sheet_id, "row", ts, point FROM ({LOAD_FIELD_READINGS})
WHERE NOT ({fold('point')} LIKE 'entrada%' OR {fold('point')} LIKE 'saida%'
  OR len(list_intersect(string_split_regex({fold('point')}, '[^a-z0-9]+'),
     ['max', 'maximo', 'maxima', 'min', 'minimo', 'minima', 'media', 'acumulado'])) > 0)
"""

INFILTRATED_TYPED = f"""
WITH r AS (
  SELECT i.*, u.uploaded_at, u.file_name, s.sheet_name
  FROM infiltration_log i JOIN sheets s USING (sheet_id) JOIN uploads u USING (upload_id)
), by_well AS (
  SELECT sheet_id, bool_and({ident('saida')} IS NULL) AS by_well FROM infiltration_log GROUP BY sheet_id
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY data, saida, poco, volume_infiltrado ORDER BY uploaded_at, sheet_id, "row") AS rn
    FROM r) WHERE rn = 1
)
SELECT sheet_id, "row", file_name, sheet_name, {date('data')} AS ts,
  CASE WHEN by_well THEN {ident('poco')} ELSE {ident('saida')} END AS outlet,
  {locale('volume_infiltrado')} AS volume
FROM kept JOIN by_well USING (sheet_id)
"""

LOAD_INFILTRATED = f"""
SELECT * FROM ({INFILTRATED_TYPED}) WHERE ts IS NOT NULL AND outlet IS NOT NULL
"""

INFILTRATED_REPORT = _volume_report(LOAD_INFILTRATED, "outlet")

SERIES_INPUT = f"SELECT * FROM ({LOAD_FIELD_READINGS})"

CLIP_QUANTILES = f"""
WITH f AS ({SERIES_INPUT}),
q AS (SELECT point, parameter, quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.95) AS hi
      FROM f WHERE value IS NOT NULL GROUP BY point, parameter)
SELECT sheet_id, "row", CASE WHEN value IS NULL THEN NULL ELSE least(greatest(value, lo), hi) END AS value_clipped
FROM f LEFT JOIN q USING (point, parameter)
"""

ROLLING_MEAN = f"""
SELECT sheet_id, "row", avg(value) OVER (
  PARTITION BY point, parameter ORDER BY ts, sheet_id, "row" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling
FROM ({SERIES_INPUT})
"""

ENCODE_STATES = f"""
WITH f AS ({SERIES_INPUT}),
firsts AS (SELECT status, min((ts, sheet_id, "row")) AS first FROM f WHERE status IS NOT NULL GROUP BY status),
codes AS (SELECT status, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS code FROM firsts)
SELECT sheet_id, "row", status, code FROM f LEFT JOIN codes USING (status)
"""

STATE_DURATIONS = f"""
WITH s AS (
  SELECT point, parameter, status, ts,
    lead(ts) OVER (PARTITION BY point, parameter ORDER BY ts, sheet_id, "row") AS nxt
  FROM ({SERIES_INPUT}) WHERE status IS NOT NULL)
SELECT point, parameter, status AS state, sum(epoch(nxt) - epoch(ts)) AS seconds
FROM s WHERE nxt IS NOT NULL GROUP BY point, parameter, status
"""

NUMERIC_INSIGHTS = f"""
WITH f AS ({SERIES_INPUT}),
w AS (SELECT min(ts) AS s, max(ts) AS e, count(*) AS n FROM f),
g AS (
  SELECT point, parameter,
    arg_min(value, (ts, sheet_id, "row")) FILTER (WHERE value IS NOT NULL) AS first,
    arg_max(value, (ts, sheet_id, "row")) FILTER (WHERE value IS NOT NULL) AS last,
    min(value) AS min, max(value) AS max,
    regr_slope(value, epoch(ts) / 86400.0) FILTER (WHERE value IS NOT NULL) AS slope,
    count(DISTINCT ts) FILTER (WHERE value IS NOT NULL) AS times,
    count(value) AS n
  FROM f GROUP BY point, parameter)
SELECT point, parameter, w.s AS window_start, w.e AS window_end, CAST(w.n AS BIGINT) AS rows,
  first, last, last - first AS change,
  CASE WHEN first <> 0 THEN (last - first) / first * 100 END AS pct_change,
  min, max, CASE WHEN times >= 2 THEN slope END AS slope_per_day, g.n = 0 AS is_empty
FROM g, w
"""

STATE_INSIGHTS = f"""
WITH f AS ({SERIES_INPUT}),
s AS (SELECT point, parameter, status, ts, sheet_id, "row",
        lag(status) OVER (PARTITION BY point, parameter ORDER BY ts, sheet_id, "row") AS prev
      FROM f WHERE status IS NOT NULL),
per AS (SELECT point, parameter, arg_max(status, (ts, sheet_id, "row")) AS last_state,
          CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> status) AS BIGINT) AS changes
        FROM s GROUP BY point, parameter),
counts AS (SELECT point, parameter, status AS state, CAST(count(*) AS BIGINT) AS count FROM s GROUP BY ALL)
SELECT point, parameter, state, count, last_state, changes, false AS is_empty FROM counts JOIN per USING (point, parameter)
UNION ALL
SELECT DISTINCT point, parameter, NULL, CAST(0 AS BIGINT), NULL, CAST(0 AS BIGINT), true FROM f
WHERE (point, parameter) NOT IN (SELECT (point, parameter) FROM per)
"""

LEVEL_VS_INFILTRATION = f"""
WITH l AS (SELECT ts, {grouped('na')} AS na_val FROM ({LEVELS_DATED}) WHERE {ident('poco')} IS NOT NULL),
na AS (SELECT ts, avg(na_val) AS mean_na FROM l GROUP BY ts),
i AS (SELECT ts, coalesce(sum(volume), 0) AS infiltrated FROM ({LOAD_INFILTRATED}) GROUP BY ts)
SELECT coalesce(na.ts, i.ts) AS ts, mean_na, infiltrated FROM na FULL JOIN i ON na.ts = i.ts
"""

_SUMMARY_POINT = (
    f"({fold('point')} LIKE 'entrada%' OR {fold('point')} LIKE 'saida%' "
    f"OR len(list_intersect(string_split_regex({fold('point')}, '[^a-z0-9]+'), "
    "['max', 'maximo', 'maxima', 'min', 'minimo', 'minima', 'media', 'acumulado'])) > 0)"
)

DIMENSION_VALUES = f"""
WITH v AS (
  SELECT DISTINCT 'well' AS dimension, well AS value, 12 AS k FROM ({LOAD_PUMPED}) WHERE {fold('well')} <> 'acumulado'
  UNION ALL SELECT DISTINCT 'outlet', outlet, 12 FROM ({LOAD_INFILTRATED}) WHERE {fold('outlet')} <> 'acumulado'
  UNION ALL SELECT DISTINCT 'point', point, 8 FROM ({LOAD_FIELD_READINGS})
  UNION ALL SELECT DISTINCT 'detailed_well', point, 1 FROM ({LOAD_FIELD_READINGS}) WHERE NOT {_SUMMARY_POINT}
  UNION ALL SELECT DISTINCT 'lab_parameter', parameter, 6 FROM ({LOAD_LAB_RESULTS})
  UNION ALL SELECT DISTINCT 'sample', sample_id, 3 FROM ({LOAD_LAB_RESULTS}) WHERE sample_id IS NOT NULL
), r AS (
  SELECT dimension, value, k, row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS rank
  FROM v WHERE value IS NOT NULL)
SELECT dimension, value, CAST(rank AS BIGINT) AS rank, rank <= k AS is_default FROM r
"""

WELL_CATALOG = f"""
SELECT DISTINCT well FROM (
  SELECT well FROM ({LOAD_PUMPED})
  UNION ALL SELECT {ident('poco')} AS well FROM ({LEVELS_DATED}))
WHERE well IS NOT NULL AND {fold('well')} <> 'acumulado'
"""

FILTER_PERIOD = f"""
WITH p AS ({LOAD_PUMPED}),
b AS (SELECT CAST(max(ts) AS DATE) AS l, CAST(min(ts) AS DATE) AS e FROM p),
per AS (SELECT greatest(CAST(l - INTERVAL 1 MONTH AS DATE), e) AS s, l FROM b)
SELECT sheet_id, "row", ts, well, volume FROM p, per
WHERE p.ts >= CAST(per.s AS TIMESTAMP) AND p.ts < CAST(per.l + 1 AS TIMESTAMP)
"""

CUMULATIVE_VOLUME = f"""
WITH p AS ({LOAD_PUMPED}),
b AS (SELECT CAST(max(ts) AS DATE) AS l, CAST(min(ts) AS DATE) AS e FROM p),
per AS (SELECT greatest(CAST(l - INTERVAL 1 MONTH AS DATE), e) AS s, l FROM b),
rows AS (SELECT p.* FROM p, per WHERE p.ts >= CAST(per.s AS TIMESTAMP) AND p.ts < CAST(per.l + 1 AS TIMESTAMP)),
reported AS (SELECT ts, coalesce(sum(volume), 0) AS cumulative, 'reported' AS source
             FROM rows WHERE {fold('well')} = 'acumulado' GROUP BY ts),
per_well AS (SELECT ts, well, coalesce(sum(volume), 0) AS v FROM rows WHERE {fold('well')} <> 'acumulado' GROUP BY ts, well),
computed AS (
  SELECT ts, sum(total) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative, 'computed' AS source
  FROM (SELECT ts, sum(v) AS total FROM per_well GROUP BY ts)
  WHERE NOT EXISTS (SELECT 1 FROM reported))
SELECT * FROM reported UNION ALL SELECT * FROM computed
"""

REFERENCE_SQL = {
    "parse_locale_numbers": PARSE_LOCALE_NUMBERS,
    "load_pumped": LOAD_PUMPED,
    "volume_by_point": VOLUME_BY_POINT,
    "pumped_report": PUMPED_REPORT,
    "split_level_readings": SPLIT_LEVEL_READINGS,
    "convert_unit_readings": CONVERT_UNIT_READINGS,
    "parse_lab_results": PARSE_LAB_RESULTS,
    "load_lab_results": LOAD_LAB_RESULTS,
    "filter_lab_results": FILTER_LAB_RESULTS,
    "lab_pivot": LAB_PIVOT,
    "combine_date_time": COMBINE_DATE_TIME,
    "load_field_readings": LOAD_FIELD_READINGS,
    "insitu_by_point": INSITU_BY_POINT,
    "classify_insitu_scope": CLASSIFY_INSITU_SCOPE,
    "campaign_summary": CAMPAIGN_SUMMARY,
    "samples_by_month": SAMPLES_BY_MONTH,
    "well_type_counts": WELL_TYPE_COUNTS,
    "tag_well_type": TAG_WELL_TYPE,
    "carry_status_forward": CARRY_STATUS_FORWARD,
    "exclude_summary_rows": EXCLUDE_SUMMARY_ROWS,
    "load_infiltrated": LOAD_INFILTRATED,
    "infiltrated_report": INFILTRATED_REPORT,
    "clip_quantiles": CLIP_QUANTILES,
    "rolling_mean": ROLLING_MEAN,
    "encode_states": ENCODE_STATES,
    "state_durations": STATE_DURATIONS,
    "numeric_insights": NUMERIC_INSIGHTS,
    "state_insights": STATE_INSIGHTS,
    "level_vs_infiltration": LEVEL_VS_INFILTRATION,
    "dimension_values": DIMENSION_VALUES,
    "well_catalog": WELL_CATALOG,
    "filter_period": FILTER_PERIOD,
    "cumulative_volume": CUMULATIVE_VOLUME,
}
