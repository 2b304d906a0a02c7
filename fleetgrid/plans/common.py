"""Decoded inputs shared by the jobs, read from a data folder.

Each helper reads only the table it needs and returns the decoded,
deduplicated frame; the jobs compose them.  Catalyst prunes unused columns
down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgrid.operators import coordination, messages
from fleetgrid.sources import tables


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_requests(tables.read_messages(spark, data_dir, "request_msgs"))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_responses(tables.read_messages(spark, data_dir, "response_msgs"))


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_actions(tables.read_messages(spark, data_dir, "action_msgs"))


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_frequency(tables.read_messages(spark, data_dir, "freq_msgs"))


def sysfreq(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordination.system_frequency(batches(spark, data_dir))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.run_settings(tables.read_runs(spark, data_dir))


# Reference SQL (DuckDB dialect) for the decoded inputs, used by the tests as
# an independent statement of the validation rules.  Each constant is a list
# of common table expressions over the raw tables registered as views.

def _heartbeat_sql(o: str) -> str:
    return f"""coalesce(CASE json_type({o}, '$.heartbeat')
        WHEN 'BOOLEAN' THEN json_extract({o}, '$.heartbeat')::BOOLEAN
        WHEN 'VARCHAR' THEN length(json_extract_string({o}, '$.heartbeat')) > 0
        WHEN 'BIGINT' THEN json_extract({o}, '$.heartbeat')::DOUBLE <> 0
        WHEN 'UBIGINT' THEN json_extract({o}, '$.heartbeat')::DOUBLE <> 0
        WHEN 'DOUBLE' THEN json_extract({o}, '$.heartbeat')::DOUBLE <> 0
        WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END, false)"""


def _parsed_sql(table: str, name: str) -> str:
    return f"""{name}_p AS (
  SELECT msg_seq, run_id, ts, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS j
  FROM {table}
), {name}_o AS (
  SELECT *, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN j END AS o
  FROM {name}_p
), {name}_h AS (
  SELECT *, CASE WHEN o IS NOT NULL THEN {_heartbeat_sql('o')} ELSE false END AS is_hb
  FROM {name}_o
)"""


def _str_ok(o: str, key: str, non_empty: bool = True) -> str:
    cond = f"json_type({o}, '$.{key}') = 'VARCHAR'"
    if non_empty:
        cond += f" AND json_extract_string({o}, '$.{key}') <> ''"
    return f"({cond})"


DECODED_REQUESTS_SQL = _parsed_sql("request_msgs", "rq") + f""", rq_valid AS (
  SELECT msg_seq, run_id, ts,
         json_extract_string(o, '$.id') AS request_id,
         json_extract_string(o, '$.batteryId') AS battery_id,
         json_extract_string(o, '$.requestType') AS request_type
  FROM rq_h
  WHERE NOT is_hb AND o IS NOT NULL
    AND list_sort(json_keys(o)) = ['batteryId', 'id', 'requestType']
    AND {_str_ok('o', 'id')} AND {_str_ok('o', 'batteryId')}
    AND json_type(o, '$.requestType') = 'VARCHAR'
    AND json_extract_string(o, '$.requestType') IN ('CHARGE', 'DISCHARGE')
), requests AS (
  SELECT request_id, battery_id, request_type, run_id, ts, msg_seq FROM rq_valid
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, msg_seq) = 1
)"""

DECODED_RESPONSES_SQL = _parsed_sql("response_msgs", "rs") + f""", rs_valid AS (
  SELECT msg_seq, run_id, ts,
         json_extract_string(o, '$.id') AS request_id,
         json_extract_string(o, '$.batteryId') AS battery_id,
         json_extract_string(o, '$.responseType') AS response_type,
         CASE WHEN json_type(o, '$.originalRequestType') = 'VARCHAR'
              THEN json_extract_string(o, '$.originalRequestType') END AS original_request_type
  FROM rs_h
  WHERE NOT is_hb AND o IS NOT NULL
    AND coalesce(list_bool_and(list_transform(json_keys(o),
        lambda k: k IN ('id', 'batteryId', 'responseType', 'originalRequestType'))), true)
    AND {_str_ok('o', 'id')} AND {_str_ok('o', 'batteryId')}
    AND json_type(o, '$.responseType') = 'VARCHAR'
    AND json_extract_string(o, '$.responseType') IN ('GRANTED', 'DENIED')
    AND (json_type(o, '$.originalRequestType') IS NULL
         OR json_type(o, '$.originalRequestType') = 'NULL'
         OR (json_type(o, '$.originalRequestType') = 'VARCHAR'
             AND json_extract_string(o, '$.originalRequestType') IN ('CHARGE', 'DISCHARGE')))
), responses AS (
  SELECT request_id, battery_id, response_type, original_request_type, run_id, ts, msg_seq
  FROM rs_valid
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, msg_seq) = 1
)"""

DECODED_ACTIONS_SQL = _parsed_sql("action_msgs", "ac") + f""", ac_valid AS (
  SELECT msg_seq, run_id, ts, value,
         json_extract_string(o, '$.batteryId') AS battery_id,
         json_extract_string(o, '$.actionType') AS action_type
  FROM ac_h
  WHERE NOT is_hb AND o IS NOT NULL
    AND list_sort(json_keys(o)) = ['actionType', 'batteryId', 'id']
    AND {_str_ok('o', 'id', non_empty=False)} AND {_str_ok('o', 'batteryId')}
    AND json_type(o, '$.actionType') = 'VARCHAR'
    AND json_extract_string(o, '$.actionType') IN ('CHARGE', 'DISCHARGE')
), actions AS (
  SELECT msg_seq, battery_id, action_type, run_id, ts FROM ac_valid
  QUALIFY row_number() OVER (PARTITION BY run_id, ts, value ORDER BY msg_seq) = 1
)"""

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"

DECODED_BATCHES_SQL = _parsed_sql("freq_msgs", "fq") + f""", fq_a AS (
  SELECT msg_seq, run_id, ts, value, is_hb,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'ARRAY'
              THEN json_extract(j, '$[*]') END AS elems
  FROM fq_h
), fq_valid AS (
  SELECT msg_seq, run_id, ts, value, elems FROM fq_a
  WHERE NOT is_hb AND elems IS NOT NULL
    AND coalesce(list_bool_and(list_transform(elems, lambda e: coalesce(
          json_type(e) = 'OBJECT'
          AND list_bool_and(list_transform(json_keys(e), lambda k: k IN
              ('timestamp', 'location', 'voltage', 'current', 'frequency', 'consumption', 'production')))
          AND json_type(e, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(e, '$.timestamp'), '{_ISO}')
          AND TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL
          AND json_type(e, '$.location') = 'VARCHAR'
          AND json_type(e, '$.frequency') IN {_NUM}
          AND coalesce(json_type(e, '$.voltage'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          AND coalesce(json_type(e, '$.current'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          AND coalesce(json_type(e, '$.consumption'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
          AND coalesce(json_type(e, '$.production'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        , false))), true)
), batches AS (
  SELECT msg_seq, run_id, ts, len(elems) AS n_readings,
         list_max(list_transform(elems, lambda e: CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ)))
           AS batch_time,
         list_transform(elems, lambda e: CAST(json_extract(e, '$.frequency') AS DOUBLE)) AS freqs,
         list_transform(elems, lambda e: json_extract_string(e, '$.location')) AS locs
  FROM fq_valid
  QUALIFY row_number() OVER (PARTITION BY run_id, ts, value ORDER BY msg_seq) = 1
), sysfreq AS (
  SELECT msg_seq, run_id, n_readings,
         CASE WHEN n_readings > 0 THEN list_sum(freqs) / n_readings ELSE 0.0 END AS frequency,
         CASE WHEN n_readings > 0 THEN batch_time ELSE TIMESTAMPTZ '1970-01-01 00:00:00+00' END AS sys_ts
  FROM batches
)"""
