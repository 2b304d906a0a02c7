"""Grid-operator jobs: recorded readings, ticks, inertia, energy and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.config import NOMINAL_HZ
from fleetgrid.operators import coordination, grid
from fleetgrid.plans import common
from fleetgrid.sources import tables

# Days per bucket when ranking a location's readings in time order.
HEAD_BUCKET_SECONDS = 24 * 3600


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.scan_pmu(tables.read_pmu_history(spark, data_dir))


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.tick_times(_scanned(spark, data_dir))


def pmu_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded readings with parsed times and a flag for readings usable in replay."""
    return _scanned(spark, data_dir)


def location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reading locations (exact strings) and readings per run."""
    return tables.read_pmu_history(spark, data_dir).groupBy("run_id").agg(
        F.count_distinct("location").alias("n_locations"), F.count(F.lit(1)).alias("n_readings"))


def tick_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's readings cut into ticks of one instant, numbered in time order."""
    return grid.tick_batches(_scanned(spark, data_dir))


def inertia_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick with the DK2 inertia of the hour in force (0 before the first hour)."""
    hours = grid.inertia_hours(tables.read_inertia(spark, data_dir))
    return grid.inertia_asof(_ticks(spark, data_dir), hours).select("run_id", "batch_id", "tick_time", "hour_utc", "inertia_gws")


def _assigned(spark: SparkSession, data_dir: str, ticks: DataFrame) -> DataFrame:
    acts = common.actions(spark, data_dir).select("msg_seq", "run_id", "ts", "action_type")
    return grid.actions_by_tick(acts, ticks)


def actions_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reported action with the tick that applies it (null while pending)."""
    return _assigned(spark, data_dir, _ticks(spark, data_dir)).select(
        "msg_seq", "run_id", "ts", "action_type", "batch_id")


def _net(spark: SparkSession, data_dir: str, ticks: DataFrame) -> DataFrame:
    n = grid.net_packets(_assigned(spark, data_dir, ticks), ticks)
    return n.join(grid.packet_gws(tables.read_runs(spark, data_dir)), "run_id", "left")


def net_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net packets (discharges minus charges) and net grid energy per tick."""
    n = _net(spark, data_dir, _ticks(spark, data_dir))
    return n.select("run_id", "batch_id", "tick_time", "net_packets",
                    (F.col("net_packets") * F.col("packet_gws")).alias("net_gws"))


def _f0(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_runs(spark, data_dir).select("run_id", "nominal_hz").withColumnRenamed("nominal_hz", "f0")


def nominal_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks where a location's recorded frequency crosses or reaches nominal."""
    ticks = _ticks(spark, data_dir)
    flagged = grid.nominal_crossings(grid.tick_readings(_scanned(spark, data_dir), ticks), ticks, _f0(spark, data_dir))
    return flagged.select("run_id", "batch_id", "tick_time", "crossed")


def open_loop_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carried energy per tick with resets on recorded (not adjusted) crossings."""
    ticks = _ticks(spark, data_dir)
    net = _net(spark, data_dir, ticks)
    flagged = grid.nominal_crossings(grid.tick_readings(_scanned(spark, data_dir), ticks), net, _f0(spark, data_dir))
    out = grid.open_loop_energy(flagged)
    return out.select("run_id", "batch_id", "tick_time",
                      (F.col("net_packets") * F.col("packet_gws")).alias("net_gws"), "crossed", "energy_gws")


def ledger_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of every tick with the tick's net packets, inertia, packet size and nominal."""
    ticks = _ticks(spark, data_dir)
    net = _net(spark, data_dir, ticks)
    hours = grid.inertia_hours(tables.read_inertia(spark, data_dir))
    with_h = grid.inertia_asof(net, hours)
    readings = grid.tick_readings(_scanned(spark, data_dir), ticks)
    tick_cols = with_h.select("run_id", "batch_id", "net_packets", "inertia_gws", "packet_gws", "f0")
    return readings.join(tick_cols, ["run_id", "batch_id"]).withColumn(
        "f0", F.coalesce("f0", F.lit(NOMINAL_HZ)))


def grid_operator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings per run, apply battery packets through inertia, reset on adjusted crossings."""
    led = grid.grid_ledger(ledger_input(spark, data_dir))
    return led.select("file_name", "position", "run_id", "tick_time", "location", "frequency",
                      "adjusted_hz", "energy_gws", "crossed")


def battery_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's recorded frequency against the one after its battery actions: did the fleet steady the grid?

    Both are compared as means over a tick's readings.
    """
    runs = tables.read_runs(spark, data_dir).select("run_id", F.coalesce("nominal_hz", F.lit(NOMINAL_HZ)).alias("f0"))
    ticks = grid_operator_job(spark, data_dir).groupBy("run_id", "tick_time").agg(
        F.avg("frequency").alias("recorded"), F.avg("adjusted_hz").alias("adjusted"), F.bool_or("crossed").alias("crossed"))
    per_run = ticks.join(runs, "run_id").groupBy("run_id").agg(
        F.count("*").alias("ticks"), F.count_if("crossed").alias("resets"),
        *(F.avg(F.abs(F.col(c) - F.col("f0"))).alias(f"{c}_dev_hz") for c in ("recorded", "adjusted")),
        *(F.stddev_samp(c).alias(f"{c}_stddev_hz") for c in ("recorded", "adjusted")),
        F.max(F.abs(F.col("adjusted") - F.col("recorded"))).alias("max_shift_hz"))
    return runs.select("run_id").join(per_run, "run_id", "left").fillna(0, ["ticks", "resets"])


def frequency_publication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjusted readings of each tick as the message that coordinators consume; ``sources.broker.publish`` sends them."""
    place = ["file_name", "position"]
    measured = tables.read_pmu_history(spark, data_dir).select(*place, "voltage", "current", "consumption", "production")
    readings = grid_operator_job(spark, data_dir).join(measured, place)
    stamp = F.date_format(F.to_utc_timestamp("tick_time", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    reading = F.struct("location", *place, stamp.alias("timestamp"), "voltage", "current", F.col("adjusted_hz").alias("frequency"),
                       "consumption", "production")
    fields = ("timestamp", "location", "voltage", "current", "frequency", "consumption", "production")
    wire = F.transform(F.array_sort(F.collect_list(reading)), lambda r: F.struct(*(r[f].alias(f) for f in fields)))
    return readings.groupBy("run_id", F.col("tick_time").alias("ts")).agg(
        F.count("*").cast("int").alias("n_readings"), F.avg("adjusted_hz").alias("system_hz"),
        F.to_json(wire).alias("value")).select("run_id", F.lit("frequency_measurements").alias("topic"), "ts", "n_readings",
                                               "system_hz", "value")


def grid_operator_outputs(spark: SparkSession, data_dir: str, out_dir: str,
                          start_state: DataFrame | None = None) -> dict[str, str]:
    """Write adjusted readings partitioned by run, and the carried state per run
    that a later batch passes back as ``start_state``."""
    base = out_dir.rstrip("/")
    led = grid.grid_ledger(ledger_input(spark, data_dir), start_state)
    paths = {"readings": f"{base}/adjusted_readings", "state": f"{base}/ledger_state"}
    led.write.mode("overwrite").partitionBy("run_id").parquet(paths["readings"])
    grid.ledger_state(spark.read.parquet(paths["readings"])).write.mode("overwrite").parquet(paths["state"])
    return paths


def location_head(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first n usable readings of each run and location, time cut to seconds."""
    u = _scanned(spark, data_dir).where("usable")
    order = [F.col("reading_time").asc(), F.col("position").asc()]
    day = F.floor(F.unix_micros("reading_time") / F.lit(HEAD_BUCKET_SECONDS * 1_000_000))
    u = u.withColumn("_d", day)
    local = u.withColumn("_r", F.row_number().over(Window.partitionBy("run_id", "location", "_d").orderBy(*order)))
    cand = local.where(F.col("_r") <= n)
    # Only the earliest buckets can hold the first n rows: keep buckets while
    # the rows before them number fewer than n.
    per_day = cand.groupBy("run_id", "location", "_d").agg(F.count(F.lit(1)).alias("_c"))
    before = per_day.withColumn("_before", F.sum("_c").over(
        Window.partitionBy("run_id", "location").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)))
    keep = before.where(F.coalesce("_before", F.lit(0)) < n).select("run_id", "location", "_d",
                                                                     F.coalesce("_before", F.lit(0)).alias("_b"))
    ranked = cand.join(keep, ["run_id", "location", "_d"]).withColumn("rn", F.col("_b") + F.col("_r"))
    return ranked.where(F.col("rn") <= n).select(
        "run_id", "location", F.col("rn").cast("int").alias("rn"),
        F.date_trunc("second", "reading_time").alias("time_s"), "frequency")


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_inertia(spark, data_dir)
    return raw.withColumn("hour_utc", grid.published_hour())


def inertia_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the inertia series that are missing, conflicting or lack DK2."""
    h = _hours(spark, data_dir).where(F.col("hour_utc").isNotNull())
    per_hour = h.groupBy("hour_utc").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in (
            "HourUTC", "HourDK", "InertiaNordicGWs", "InertiaDK2GWs", "InertiaNOGWs", "InertiaSEGWs",
            "InertiaFIGWs")])).alias("_rows"),
        F.count(F.col("InertiaDK2GWs")).alias("_dk2"))
    span = h.agg(F.min("hour_utc").alias("lo"), F.max("hour_utc").alias("hi"))
    all_hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_utc"))
    j = all_hours.join(per_hour, "hour_utc", "left")
    issue = (F.when(F.col("_rows").isNull(), "missing").when(F.col("_rows") > 1, "conflict")
             .when(F.col("_dk2") == 0, "no_dk2"))
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select("hour_utc", "issue")


def inertia_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated hourly inertia ordered into a timeline where row i serves hour i.

    Rows whose hour does not parse are rejected; identical rows count once; two
    distinct rows for one hour fail the job.
    """
    h = _hours(spark, data_dir).where(F.col("hour_utc").isNotNull()).distinct()
    dup = F.count(F.lit(1)).over(Window.partitionBy("hour_utc"))
    h = h.withColumn("_dup", dup).withColumn("_check", F.when(
        F.col("_dup") > 1, F.raise_error(F.concat(F.lit("conflicting inertia rows for hour "),
                                                  F.col("HourUTC"))))).where(F.col("_check").isNull())
    ordered = h.withColumn("hour_index", F.row_number().over(Window.orderBy("hour_utc")) - 1)
    return ordered.select(
        F.col("hour_index").cast("long").alias("hour_index"), "hour_utc", F.col("HourDK").alias("hour_dk"),
        F.col("InertiaNordicGWs").alias("nordic_gws"), F.col("InertiaDK2GWs").alias("dk2_gws"),
        F.col("InertiaNOGWs").alias("no_gws"), F.col("InertiaSEGWs").alias("se_gws"),
        F.col("InertiaFIGWs").alias("fi_gws"))


def rejected_inertia_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia rows whose HourUTC does not parse as an hour."""
    return _hours(spark, data_dir).where(F.col("hour_utc").isNull()).drop("hour_utc")


def latest_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register row for inertia: DK2 of the latest hour that has one."""
    hours = grid.inertia_hours(tables.read_inertia(spark, data_dir))
    best = hours.agg(F.max_by(F.struct("dk2", "hour_utc"), F.struct("hour_utc", "dk2")).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.lit(None).cast("long").alias("run_id"), F.lit("inertia_dk2").alias("key"),
        F.col("b.dk2").alias("value"), F.col("b.hour_utc").alias("at"))


def latest_grid_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the latest system frequency per run and the latest DK2 inertia."""
    freq = coordination.latest_frequency(common.sysfreq(spark, data_dir))
    return freq.unionByName(latest_inertia(spark, data_dir))


# Reference SQL (DuckDB) for the grid-side jobs, over the raw tables.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"

PMU_SCAN_SQL = f"""WITH scanned AS (
  SELECT file_name, position, run_id,
         CASE WHEN regexp_full_match(timestamp, '{_ISO}') THEN TRY_CAST(timestamp AS TIMESTAMPTZ) END AS reading_time,
         location, frequency, voltage, current, consumption, production
  FROM pmu_history
)"""

PMU_HISTORY_SCAN_SQL = PMU_SCAN_SQL + """
SELECT *, reading_time IS NOT NULL AND frequency IS NOT NULL AS usable FROM scanned"""

LOCATION_COUNT_SQL = """SELECT run_id, count(DISTINCT location)::BIGINT AS n_locations, count(*)::BIGINT AS n_readings
FROM pmu_history GROUP BY run_id"""

TICKS_SQL = PMU_SCAN_SQL + """,
usable AS (SELECT * FROM scanned WHERE reading_time IS NOT NULL AND frequency IS NOT NULL),
ticks AS (
  SELECT run_id, reading_time AS tick_time,
         row_number() OVER (PARTITION BY run_id ORDER BY reading_time)::BIGINT AS batch_id
  FROM (SELECT DISTINCT run_id, reading_time FROM usable)
)"""

_HOURS = """, hours AS (
  SELECT hour_utc, dk2 FROM (
    SELECT DISTINCT
      CASE WHEN regexp_full_match(HourUTC, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN TRY_CAST(HourUTC || 'Z' AS TIMESTAMPTZ) END AS hour_utc,
      InertiaDK2GWs AS dk2
    FROM inertia_hours)
  WHERE hour_utc IS NOT NULL AND dk2 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hour_utc ORDER BY dk2 DESC) = 1
)"""

INERTIA_ASOF_SQL = TICKS_SQL + _HOURS + """
SELECT t.run_id, t.batch_id, t.tick_time, h.hour_utc, coalesce(h.dk2, 0.0) AS inertia_gws
FROM ticks t ASOF LEFT JOIN hours h ON t.tick_time >= h.hour_utc"""

ACTIONS_BY_TICK_SQL = TICKS_SQL + ", " + common.DECODED_ACTIONS_SQL + """,
rev AS (SELECT run_id, -epoch_us(tick_time) AS k, batch_id FROM ticks),
assigned AS (
  SELECT a.msg_seq, a.run_id, a.ts, a.action_type, r.batch_id
  FROM (SELECT *, -epoch_us(ts) AS k FROM actions) a ASOF LEFT JOIN rev r ON a.run_id = r.run_id AND a.k >= r.k
)
SELECT * FROM assigned"""

NET_ENERGY_SQL = ACTIONS_BY_TICK_SQL.replace("\nSELECT * FROM assigned", "") + """,
n AS (SELECT run_id, batch_id, sum(CASE action_type WHEN 'DISCHARGE' THEN 1 ELSE -1 END) AS np
      FROM assigned WHERE batch_id IS NOT NULL GROUP BY ALL)
SELECT t.run_id, t.batch_id, t.tick_time, coalesce(n.np, 0)::BIGINT AS net_packets,
       coalesce(n.np, 0) * g.packet_power_w * g.packet_time_s / 1e9 AS net_gws
FROM ticks t LEFT JOIN n ON n.run_id = t.run_id AND n.batch_id = t.batch_id
LEFT JOIN grid_runs g ON g.run_id = t.run_id"""

NOMINAL_CROSSINGS_SQL = TICKS_SQL + """,
r AS (
  SELECT u.run_id, t.batch_id, u.location, u.frequency
  FROM usable u JOIN ticks t ON t.run_id = u.run_id AND t.tick_time = u.reading_time
), pairs AS (
  SELECT c.run_id, c.batch_id, p.frequency AS prev, c.frequency AS cur, coalesce(g.nominal_hz, 50.0) AS f0
  FROM r c JOIN r p ON p.run_id = c.run_id AND p.batch_id = c.batch_id - 1 AND p.location = c.location
  LEFT JOIN grid_runs g ON g.run_id = c.run_id
), flags AS (
  SELECT run_id, batch_id, bool_or((prev > f0 AND f0 >= cur) OR (prev < f0 AND f0 <= cur)) AS c
  FROM pairs GROUP BY ALL
)
SELECT t.run_id, t.batch_id, t.tick_time, coalesce(f.c, false) AS crossed
FROM ticks t LEFT JOIN flags f ON f.run_id = t.run_id AND f.batch_id = t.batch_id"""

LOCATION_HEAD_SQL = PMU_SCAN_SQL + """
SELECT run_id, location,
       CAST(row_number() OVER (PARTITION BY run_id, location ORDER BY reading_time, position) AS INTEGER) AS rn,
       date_trunc('second', reading_time) AS time_s, frequency
FROM scanned WHERE reading_time IS NOT NULL AND frequency IS NOT NULL
QUALIFY rn <= 1000"""

INERTIA_GAPS_SQL = """WITH h AS (
  SELECT *, CASE WHEN regexp_full_match(HourUTC, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN TRY_CAST(HourUTC || 'Z' AS TIMESTAMPTZ) END AS hour_utc
  FROM inertia_hours
), ok AS (SELECT * FROM h WHERE hour_utc IS NOT NULL),
per AS (
  SELECT hour_utc, count(*) AS rows_, count(InertiaDK2GWs) AS dk2 FROM (SELECT DISTINCT * FROM ok) GROUP BY hour_utc
), span AS (
  SELECT unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc FROM ok
)
SELECT s.hour_utc,
       CASE WHEN p.rows_ IS NULL THEN 'missing' WHEN p.rows_ > 1 THEN 'conflict' ELSE 'no_dk2' END AS issue
FROM span s LEFT JOIN per p ON p.hour_utc = s.hour_utc
WHERE p.rows_ IS NULL OR p.rows_ > 1 OR p.dk2 = 0"""
