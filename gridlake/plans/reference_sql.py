"""Reference SQL for DuckDB that states what the queries return.

Each constant is standalone DuckDB SQL over the change topics registered as
views under their table names (``cdc_telemetry`` ...), with the session time
zone set to UTC.  The SQL restates the rules directly and naively (JSON path
extraction per field, window ranking for the latest version, recursive walks
for the hierarchy), independently of the Spark plans, so tests can run both
over the same tables and compare.  The CTE text is generated from the entity
specs so every constant uses the same declared fields.
"""

from __future__ import annotations

from gridlake import entities as E

_TEXT_INT = r"[+-]?[0-9]+"
_TEXT_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TEXT_SPECIAL = r"[+-]?(inf|infinity)|nan"
_TEXT_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?"
_TEXT_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _q(name: str) -> str:
    return f'"{name}"'


def _typed(kind: str, col: str) -> str:
    c = _q(col)
    if kind == E.TEXT:
        return c
    if kind in (E.BIGINT, E.INT):
        target = "BIGINT" if kind == E.BIGINT else "INTEGER"
        return f"CASE WHEN regexp_full_match({c}, '{_TEXT_INT}') THEN TRY_CAST({c} AS {target}) END"
    if kind == E.DOUBLE:
        return (f"CASE WHEN regexp_full_match({c}, '{_TEXT_NUM}') OR regexp_full_match(lower({c}), '{_TEXT_SPECIAL}') "
                f"THEN TRY_CAST({c} AS DOUBLE) END")
    if kind == E.TIMESTAMP:
        return (f"CASE WHEN regexp_full_match({c}, '{_TEXT_TS}') THEN TRY_CAST(CASE WHEN regexp_matches({c}, '{_TEXT_ZONE}') "
                f"THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ) END")
    if kind == E.DATE:
        return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]{{1,7}}') THEN DATE '1970-01-01' + TRY_CAST({c} AS INTEGER) "
                f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END")
    raise ValueError(kind)


def decoded(ent: E.Entity) -> str:
    """Every message with op and the declared after-image fields as text."""
    fields = ",\n  ".join(
        f"CASE WHEN op IN ('r','c','u') THEN json_extract_string(jv, '$.after.{f}') END AS {_q(f)}" for f in ent.field_names
    )
    return f"""SELECT "partition", "offset", broker_time, key, value, op,
  CASE WHEN op = 'd' THEN json_extract_string(jv, '$.before.id') END AS before_id,
  {fields}
FROM (
  SELECT *, CASE WHEN json_extract_string(jv, '$.op') IN ('r','c','u','d') THEN json_extract_string(jv, '$.op') END AS op
  FROM (
    SELECT "partition", "offset", "timestamp" AS broker_time, key, value,
      CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS jv
    FROM {ent.topic_table}
  )
)"""


def typed(ent: E.Entity) -> str:
    """Decoded rows with typed fields and the text kept as t_<field>."""
    cols = ",\n  ".join(f"{_typed(kind, f)} AS {_q(f)}" for f, kind in ent.fields)
    texts = ", ".join(f"{_q(f)} AS {_q('t_' + f)}" for f in ent.field_names)
    return f"""SELECT "partition", "offset", broker_time, key, value, op, before_id,
  {cols},
  {texts}
FROM ({decoded(ent)})"""


def gated(ent: E.Entity) -> str:
    """Typed rows with the first quarantine reason, NULL when clean."""
    required = ent.gate_columns
    bad = []
    for f in required:
        cond = f"({_q('t_' + f)} IS NOT NULL AND {_q(f)} IS NULL)"
        if ent.kind(f) == E.DOUBLE:
            cond = f"({cond} OR ({_q(f)} IS NOT NULL AND NOT isfinite({_q(f)})))"
        bad.append(cond)
    missing = " OR ".join(f"{_q('t_' + f)} IS NULL" for f in required)
    return f"""SELECT *, CASE WHEN value IS NULL THEN 'tombstone' WHEN op IS NULL THEN 'malformed'
  WHEN op = 'd' THEN 'delete' WHEN {' OR '.join(bad)} THEN 'bad_value' WHEN {missing} THEN 'incomplete' END AS reason
FROM ({typed(ent)})"""


def latest(ent: E.Entity) -> str:
    """Per merge key, the clean version from the latest message."""
    fields = ", ".join(_q(f) for f in ent.field_names)
    return f"""SELECT {fields}, "partition" AS source_partition, "offset" AS source_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY {_q(ent.merge_key)} ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({gated(ent)}) WHERE reason IS NULL
) WHERE rn = 1"""


def held(ent: E.Entity) -> str:
    """Per key id, the typed image of its latest r, c or u message."""
    fields = ", ".join(_q(f) for f in ent.field_names)
    texts = ", ".join(_q("t_" + f) for f in ent.field_names)
    return f"""SELECT key_id, {fields}, {texts} FROM (
  SELECT *, TRY_CAST(json_extract_string(decode(key), '$.id') AS BIGINT) AS key_id,
    row_number() OVER (PARTITION BY json_extract_string(decode(key), '$.id') ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({typed(ent)}) WHERE op IN ('r','c','u')
) WHERE rn = 1"""


T, EV, A, S, SI, B = E.TELEMETRY, E.EVENTS, E.ASSETS, E.SENSORS, E.SITES, E.BUILDINGS
_HOUR = "time_bucket(INTERVAL 1 HOUR, \"timestamp\")"
_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_EXACT = "CAST(sum(CAST(power_consumption AS DECIMAL(38,3))) AS DOUBLE)"

READINGS = latest(T)
EVENTS = latest(EV)

HOURLY_ENERGY = f"""SELECT site_id, building_id, asset_id, {_HOUR} AS hour, {_EXACT} AS total_power_consumption
FROM ({READINGS}) GROUP BY ALL"""

DAILY_SITE_ENERGY = f"""SELECT site_id, CAST(timezone('UTC', hour) AS DATE) AS day,
  CAST(sum(CAST(total_power_consumption AS DECIMAL(38,3))) AS DOUBLE) AS daily_energy
FROM ({HOURLY_ENERGY}) GROUP BY ALL"""

SITE_ENERGY_BASELINE = f"""SELECT site_id, count(*) AS days, avg(daily_energy) AS avg_energy, stddev_samp(daily_energy) AS stddev_energy
FROM ({DAILY_SITE_ENERGY}) GROUP BY ALL"""

DAILY_FAULTS = f"""SELECT asset_id, {_DAY} AS day, count(*) AS fault_count,
  count(*) FILTER (WHERE severity = 'High') AS high_severity_count,
  count(*) FILTER (WHERE severity = 'Medium') AS medium_severity_count,
  count(*) FILTER (WHERE severity = 'Low') AS low_severity_count
FROM ({EVENTS}) WHERE event_type = 'Fault' GROUP BY ALL"""


def _lateness(src: str, name: str) -> str:
    return f"""SELECT '{name}' AS entity, id, asset_id, "timestamp", ingested_at,
  CAST(trunc(epoch_us(ingested_at) - epoch_us("timestamp")) // 1000000 AS BIGINT) AS lateness_seconds FROM ({src})"""


ORACLES: dict[str, str] = {
    **{f"decode_{k}_changes": f"SELECT \"partition\", \"offset\", broker_time, op, {', '.join(_q(f) for f in ent.field_names)} FROM ({decoded(ent)})"
       for k, ent in (("telemetry", T), ("event", EV), ("asset", A), ("sensor", S), ("site", SI), ("building", B))},
    **{f"typed_{k}": f"SELECT \"partition\", \"offset\", op, {', '.join(_q(f) for f in ent.field_names)} FROM ({typed(ent)}) WHERE op IN ('r','c','u')"
       for k, ent in (("telemetry", T), ("events", EV), ("assets", A), ("sensors", S))},
    "quality_quarantine_telemetry": f"SELECT \"partition\", \"offset\", key, value, reason FROM ({gated(T)}) WHERE reason IS NOT NULL",
    "quality_quarantine_events": f"SELECT \"partition\", \"offset\", key, value, reason FROM ({gated(EV)}) WHERE reason IS NOT NULL",
    "keyed_upsert_assets": latest(A),
    "hourly_energy": HOURLY_ENERGY,
    "hourly_environment": f"""SELECT site_id, building_id, asset_id, {_HOUR} AS hour, avg(temperature) AS avg_temperature,
  avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration
FROM ({READINGS}) GROUP BY ALL""",
    "daily_utilization": f"""SELECT site_id, building_id, asset_id, {_DAY} AS day,
  count(*) FILTER (WHERE operating_mode = 'running') AS running_readings, count(*) AS total_readings,
  count(*) FILTER (WHERE operating_mode = 'running') / count(*) * 100 AS utilization_pct
FROM ({READINGS}) GROUP BY ALL""",
    "daily_faults": DAILY_FAULTS,
    "daily_site_energy": DAILY_SITE_ENERGY,
    "site_energy_baseline": SITE_ENERGY_BASELINE,
    "site_daily_rollup": f"""SELECT 'building' AS level, site_id, building_id, {_DAY} AS day, {_EXACT} AS energy, count(*) AS readings,
  count(*) FILTER (WHERE operating_mode = 'running') AS running_readings,
  count(*) FILTER (WHERE operating_mode = 'running') / count(*) * 100 AS utilization_pct
FROM ({READINGS}) GROUP BY site_id, building_id, day
UNION ALL
SELECT 'site', site_id, NULL, {_DAY} AS day, {_EXACT}, count(*), count(*) FILTER (WHERE operating_mode = 'running'),
  count(*) FILTER (WHERE operating_mode = 'running') / count(*) * 100
FROM ({READINGS}) GROUP BY site_id, day""",
    "site_daily_faults": f"""SELECT a.site_id, {_DAY} AS day, count(*) AS fault_count,
  count(*) FILTER (WHERE severity = 'High') AS high_severity_count,
  count(*) FILTER (WHERE severity = 'Medium') AS medium_severity_count,
  count(*) FILTER (WHERE severity = 'Low') AS low_severity_count
FROM ({EVENTS}) e JOIN ({latest(A)}) a USING (asset_id) WHERE e.event_type = 'Fault' GROUP BY ALL""",
    "building_hourly_utilization": f"""SELECT building_id, {_HOUR} AS hour,
  100.0 * count(*) FILTER (WHERE operating_mode = 'running') / count(*) AS utilization_pct
FROM ({READINGS}) GROUP BY ALL""",
    "hourly_energy_row_dedup": f"""SELECT site_id, building_id, asset_id, {_HOUR} AS hour, {_EXACT} AS total_power_consumption
FROM (SELECT DISTINCT {', '.join(_q(f) for f in T.field_names)} FROM ({gated(T)}) WHERE reason IS NULL) GROUP BY ALL""",
    "top_energy_assets": f"""SELECT h.asset_id, a.asset_name, CAST(sum(CAST(total_power_consumption AS DECIMAL(38,3))) AS DOUBLE) AS total_energy_consumption
FROM ({HOURLY_ENERGY}) h JOIN ({latest(A)}) a USING (asset_id) GROUP BY ALL
ORDER BY total_energy_consumption DESC, asset_id LIMIT 10""",
    "site_avg_daily_energy": f"""SELECT d.site_id, s.site_name, avg(daily_energy) AS avg_daily_energy_consumption
FROM ({DAILY_SITE_ENERGY}) d JOIN ({latest(SI)}) s USING (site_id) GROUP BY ALL""",
    "frequent_fault_assets": f"""SELECT f.asset_id, a.asset_name, sum(fault_count) AS total_faults_last_30_days
FROM ({DAILY_FAULTS}) f JOIN ({latest(A)}) a USING (asset_id) WHERE day >= DATE '2025-03-03' - INTERVAL 30 DAY
GROUP BY ALL HAVING sum(fault_count) > 10""",
    "abnormal_site_energy": f"""SELECT d.site_id, s.site_name, d.day, d.daily_energy, b.avg_energy, b.stddev_energy
FROM ({DAILY_SITE_ENERGY}) d JOIN ({SITE_ENERGY_BASELINE}) b USING (site_id) JOIN ({latest(SI)}) s USING (site_id)
WHERE b.stddev_energy > 0 AND d.daily_energy > b.avg_energy + 2 * b.stddev_energy""",
    "telemetry_outliers": f"""SELECT id, asset_id, "timestamp", power_consumption, mean_power, stddev_power, z FROM (
  SELECT *, (power_consumption - mean_power) / stddev_power AS z FROM (
    SELECT id, asset_id, "timestamp", power_consumption,
      avg(power_consumption) OVER (PARTITION BY asset_id) AS mean_power,
      stddev_samp(power_consumption) OVER (PARTITION BY asset_id) AS stddev_power
    FROM ({READINGS})) WHERE stddev_power > 0) WHERE abs(z) > 3""",
    "late_arrivals": f"""SELECT * FROM ({_lateness(READINGS, 'iot_telemetry')} UNION ALL {_lateness(EVENTS, 'events')})
WHERE lateness_seconds > 3600""",
    "audit_reading_natural_key": f"""SELECT site_id, building_id, asset_id, sensor_id, "timestamp", count(*) AS readings,
  min(key_id) AS min_key_id, max(key_id) AS max_key_id
FROM ({held(T)}) WHERE site_id IS NOT NULL AND building_id IS NOT NULL AND asset_id IS NOT NULL AND sensor_id IS NOT NULL
  AND "timestamp" IS NOT NULL GROUP BY ALL HAVING count(*) >= 2""",
    "audit_check_values": f"""SELECT key_id, 'event_type' AS column_name, event_type AS value FROM ({held(EV)})
WHERE event_type IS NOT NULL AND event_type NOT IN ('Alarm', 'Warning', 'Fault')
UNION ALL
SELECT key_id, 'severity', severity FROM ({held(EV)}) WHERE severity IS NOT NULL AND severity NOT IN ('Low', 'Medium', 'High')""",
}


def _not_null(ent: E.Entity) -> str:
    return " UNION ALL ".join(
        f"SELECT '{ent.name}' AS entity, key_id, '{c}' AS column_name FROM ({held(ent)}) WHERE {_q(c)} IS NULL"
        for c in ent.not_null
    )


ORACLES["audit_not_null"] = " UNION ALL ".join(_not_null(ent) for ent in E.ENTITIES.values())
ORACLES["audit_unique_keys"] = " UNION ALL ".join(
    f"""SELECT '{ent.name}' AS entity, {_q(ent.business_key)} AS business_key, count(*) AS holders,
  min(key_id) AS min_key_id, max(key_id) AS max_key_id FROM ({held(ent)}) WHERE {_q(ent.business_key)} IS NOT NULL
  GROUP BY {_q(ent.business_key)} HAVING count(*) >= 2"""
    for ent in E.ENTITIES.values() if ent.business_key
)
ORACLES["audit_foreign_keys"] = " UNION ALL ".join(
    f"""SELECT '{ent.name}' AS entity, key_id, '{col}' AS column_name, {_q(col)} AS value FROM ({held(ent)})
  WHERE {_q(col)} IS NOT NULL AND {_q(col)} NOT IN (SELECT {_q(tcol)} FROM ({held(E.entity(target))}) WHERE {_q(tcol)} IS NOT NULL)"""
    for ent in E.ENTITIES.values() for col, target, tcol in ent.foreign_keys
)
ORACLES["invalid_timestamps"] = " UNION ALL ".join(
    f"""SELECT '{ent.name}' AS entity, "partition", "offset", rule, TRY_CAST(json_extract_string(decode(key), '$.id') AS BIGINT) AS key_id
FROM (SELECT *, unnest(list_filter([
    CASE WHEN t_timestamp IS NOT NULL AND "timestamp" IS NULL THEN 'unparsable' END,
    CASE WHEN "timestamp" > ingested_at THEN 'future' END,
    CASE WHEN "timestamp" < ingested_at - INTERVAL 365 DAY THEN 'stale' END], lambda x: x IS NOT NULL)) AS rule
  FROM ({typed(ent)}) WHERE op IN ('r','c','u'))"""
    for ent in (T, EV)
)
_KIND = """CASE WHEN value IS NULL THEN 'tombstone' WHEN op IS NULL THEN 'malformed' WHEN op = 'r' THEN 'snapshot'
  WHEN op = 'c' THEN 'insert' WHEN op = 'u' THEN 'update' ELSE 'delete' END"""
_CLASSIFIED = " UNION ALL ".join(
    f"""SELECT '{ent.name}' AS entity, "partition", "offset", broker_time,
  TRY_CAST(json_extract_string(decode(key), '$.id') AS BIGINT) AS key_id, {_KIND} AS kind,
  value IS NOT NULL AND row_number() OVER (PARTITION BY key, value ORDER BY broker_time, "partition", "offset") > 1 AS redelivered
FROM ({decoded(ent)})"""
    for ent in E.ENTITIES.values()
)
_LINKS = f"""WITH RECURSIVE a AS ({latest(A)}),
links AS (SELECT c.asset_id AS child, c.parent_asset_id AS parent FROM a c JOIN a p ON p.asset_id = c.parent_asset_id)"""
ORACLES["reading_consistency"] = f"""WITH r AS ({READINGS}), a AS ({latest(A)}), s AS ({latest(S)}), b AS ({latest(B)}), t AS ({latest(SI)})
SELECT r.id, 'unknown_asset' AS rule, r.asset_id AS value FROM r WHERE asset_id NOT IN (SELECT asset_id FROM a)
UNION ALL SELECT r.id, 'unknown_sensor', r.sensor_id FROM r WHERE sensor_id NOT IN (SELECT sensor_id FROM s)
UNION ALL SELECT r.id, 'unknown_building', r.building_id FROM r WHERE building_id NOT IN (SELECT building_id FROM b)
UNION ALL SELECT r.id, 'unknown_site', r.site_id FROM r WHERE site_id NOT IN (SELECT site_id FROM t)
UNION ALL SELECT r.id, 'sensor_asset_mismatch', r.sensor_id FROM r JOIN s USING (sensor_id) WHERE s.asset_id <> r.asset_id
UNION ALL SELECT r.id, 'building_site_mismatch', r.building_id FROM r JOIN b USING (building_id) WHERE b.site_id <> r.site_id
UNION ALL SELECT r.id, 'asset_site_mismatch', r.asset_id FROM r JOIN a USING (asset_id) WHERE a.site_id <> r.site_id"""


def _with_event_date(src: str) -> str:
    return f"SELECT *, strftime(timezone('UTC', \"timestamp\"), '%Y%m%d') AS load_date FROM ({src})"


_RUN = "'20250331'"
ORACLES["batch_silver_gate"] = _with_event_date(READINGS)
ORACLES["batch_gold_faults"] = DAILY_FAULTS
ORACLES["batch_extract_bronze"] = (
    f"SELECT \"partition\", \"offset\", broker_time, op, {', '.join(_q(f) for f in T.field_names)}, {_RUN} AS load_date "
    f"FROM ({decoded(T)})"
)
ORACLES["batch_quarantine"] = " UNION ALL ".join(
    f"SELECT '{ent.name}' AS entity, \"partition\", \"offset\", key, value, reason, {_RUN} AS load_date "
    f"FROM ({gated(ent)}) WHERE reason IS NOT NULL"
    for ent in E.ENTITIES.values()
)
ORACLES["quarantine_summary"] = f"""SELECT q.entity, q.reason, q.rejected, q.rejected / m.messages AS share FROM (
  SELECT entity, reason, count(*) AS rejected FROM ({ORACLES["batch_quarantine"]}) GROUP BY ALL) q
JOIN ({" UNION ALL ".join(f"SELECT '{ent.name}' AS entity, count(*) AS messages FROM {ent.topic_table}" for ent in E.ENTITIES.values())}) m
USING (entity)"""
ORACLES["batch_gold_dimensions"] = " UNION ALL ".join(
    f"SELECT '{ent.name}' AS entity, {_q(ent.business_key)} AS business_key FROM ({latest(ent)})"
    for ent in (SI, B, A, S)
)
ORACLES["batch_gold_telemetry"] = f"""
SELECT 'fact_hourly_energy' AS gold_table, site_id, building_id, asset_id, {_HOUR} AS bucket_start FROM ({READINGS}) GROUP BY ALL
UNION ALL
SELECT 'fact_hourly_environment', site_id, building_id, asset_id, {_HOUR} FROM ({READINGS}) GROUP BY ALL
UNION ALL
SELECT 'fact_daily_utilization', site_id, building_id, asset_id,
  CAST({_DAY} AS TIMESTAMP) AT TIME ZONE 'UTC' FROM ({READINGS}) GROUP BY ALL"""
