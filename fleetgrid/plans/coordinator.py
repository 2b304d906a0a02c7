"""Coordinator jobs: decisions from the frequency in force and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.config import NOMINAL_HZ
from fleetgrid.operators import coordination
from fleetgrid.plans import common


def system_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One system frequency per decoded reading batch."""
    return common.sysfreq(spark, data_dir)


def frequency_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with the system frequency in force when it was sent."""
    reqs = common.requests(spark, data_dir)
    out = coordination.frequency_asof(reqs, common.sysfreq(spark, data_dir))
    return out.select("request_id", "run_id", "ts", "frequency", "source_msg_seq")


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinator's decision for every valid request."""
    return coordination.coordinate(common.requests(spark, data_dir), common.sysfreq(spark, data_dir),
                                   common.runs(spark, data_dir))


def coordinator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode readings and requests and decide each request from the latest system frequency."""
    return decisions(spark, data_dir)


def decision_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granted and denied charge and discharge decisions per run and 5-second window."""
    return coordination.response_counts(decisions(spark, data_dir), type_col="request_type",
                                        with_total=False)


def response_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded responses per run and 5-second window, by outcome and request type."""
    return coordination.response_counts(common.responses(spark, data_dir))


def action_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported actions per run and 5-second window, by type."""
    return coordination.action_counts(common.actions(spark, data_dir))


def decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded responses that disagree with the rule applied to the recorded frequency."""
    expected = decisions(spark, data_dir)
    recorded = common.responses(spark, data_dir).select(
        "request_id", F.col("battery_id").alias("rec_battery"),
        F.col("response_type").alias("recorded"), F.col("original_request_type").alias("rec_type"))
    j = expected.join(recorded, "request_id", "inner")
    issue = (F.when(~F.col("rec_type").eqNullSafe(F.col("request_type")), F.lit("type_mismatch"))
             .when(F.col("recorded") != F.col("response_type"), F.lit("decision_mismatch"))
             .when(F.col("rec_battery") != F.col("battery_id"), F.lit("battery_mismatch")))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("request_id", "run_id", "ts", "frequency_hz",
                    F.col("response_type").alias("expected"), "recorded", "issue"))


def grant_rate_by_frequency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant rate of recorded responses per request type and 10 mHz frequency band."""
    reqs = common.requests(spark, data_dir)
    withf = coordination.frequency_asof(reqs, common.sysfreq(spark, data_dir))
    resp = common.responses(spark, data_dir).select("request_id", "response_type")
    j = withf.join(resp, "request_id", "inner")
    band = (F.floor((F.col("frequency") - F.lit(NOMINAL_HZ)) * 100) * 10).cast("long")
    return (j.groupBy("request_type", band.alias("band_mhz"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("response_type") == "GRANTED").alias("granted"))
            .withColumn("grant_rate", F.col("granted") / F.col("n")))


def hourly_grant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, hour and request type: decisions and the share granted."""
    d = decisions(spark, data_dir)
    return (d.groupBy("run_id", F.date_trunc("hour", "ts").alias("hour"), "request_type")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("response_type") == "GRANTED").alias("granted"))
            .withColumn("grant_rate", F.col("granted") / F.col("requests")))


def frequency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, sample deviation, maximum and minimum system frequency per run."""
    f = coordination.non_empty(common.sysfreq(spark, data_dir))
    return f.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("frequency").alias("avg_frequency"),
        F.median("frequency").alias("median_frequency"),
        F.stddev_samp("frequency").alias("stddev_frequency"),
        F.max("frequency").alias("max_frequency"), F.min("frequency").alias("min_frequency"))


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive valid batches of a run more than 15 seconds apart."""
    f = coordination.non_empty(common.sysfreq(spark, data_dir))
    w = Window.partitionBy("run_id").orderBy("sys_ts", "msg_seq")
    nxt = f.withColumn("gap_end", F.lead("sys_ts").over(w))
    gap = (F.unix_micros("gap_end") - F.unix_micros("sys_ts")) / F.lit(1e6)
    return (nxt.withColumn("gap_s", gap).where(F.col("gap_s") > 15)
            .select("run_id", F.col("sys_ts").alias("gap_start"), "gap_end", "gap_s"))


def location_frequency_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of frequency across locations within each published batch."""
    b = common.batches(spark, data_dir).where(F.col("n_readings") > 0)
    freqs = F.transform("readings", lambda r: F.struct(r["frequency"].alias("f"), r["location"].alias("l")))
    hi = F.aggregate(freqs, F.lit(None).cast("struct<f:double,l:string>"),
                     lambda acc, x: F.when(acc.isNull() | (x["f"] > acc["f"])
                                           | ((x["f"] == acc["f"]) & (x["l"] < acc["l"])), x).otherwise(acc))
    lo = F.aggregate(freqs, F.lit(None).cast("struct<f:double,l:string>"),
                     lambda acc, x: F.when(acc.isNull() | (x["f"] < acc["f"])
                                           | ((x["f"] == acc["f"]) & (x["l"] < acc["l"])), x).otherwise(acc))
    return b.select("msg_seq", "run_id", "batch_time", hi.alias("hi"), lo.alias("lo")).select(
        "msg_seq", "run_id", "batch_time", (F.col("hi.f") - F.col("lo.f")).alias("spread_hz"),
        F.col("hi.l").alias("max_location"), F.col("lo.l").alias("min_location"))


def frequency_excursions(spark: SparkSession, data_dir: str, threshold_hz: float = 0.1) -> DataFrame:
    """Episodes in which a run's system frequency stays more than 0.1 Hz from nominal."""
    f = coordination.non_empty(common.sysfreq(spark, data_dir))
    r = common.runs(spark, data_dir).select("run_id", "nominal_hz")
    f = f.join(r, "run_id", "left").withColumn("f0", F.coalesce("nominal_hz", F.lit(NOMINAL_HZ)))
    f = f.withColumn("dev", F.col("frequency") - F.col("f0")).withColumn(
        "out", F.abs("dev") > threshold_hz)
    w = Window.partitionBy("run_id").orderBy("sys_ts", "msg_seq")
    # Episode id: number of in-band batches seen so far; out batches sharing it are consecutive.
    f = f.withColumn("grp", F.sum(F.when(~F.col("out"), 1).otherwise(0)).over(w))
    ep = f.where("out").groupBy("run_id", "grp").agg(
        F.min(F.struct("sys_ts", "msg_seq", "dev")).alias("first"),
        F.max(F.struct("sys_ts", "msg_seq")).alias("last"),
        F.count(F.lit(1)).alias("n_batches"), F.max(F.abs("dev")).alias("peak_dev_hz"))
    return ep.select("run_id", F.col("first.sys_ts").alias("start_ts"), F.col("last.sys_ts").alias("end_ts"),
                     "n_batches", F.when(F.col("first.dev") > 0, "high").otherwise("low").alias("direction"),
                     "peak_dev_hz")


def rolling_frequency_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-minute mean of each run's system frequency at every batch."""
    f = coordination.non_empty(common.sysfreq(spark, data_dir))
    t = F.unix_micros("sys_ts")
    w = Window.partitionBy("run_id").orderBy(t).rangeBetween(-60_000_000 + 1, 0)
    return f.select("msg_seq", "run_id", "sys_ts", "frequency",
                    F.avg("frequency").over(w).alias("mean_1m"),
                    F.count(F.lit(1)).over(w).alias("n_1m"))


# Reference SQL (DuckDB) for the decisions: the same rule stated with an
# ASOF join over batches deduplicated to the largest msg_seq per instant.
DECISIONS_SQL = f"""WITH {common.DECODED_REQUESTS_SQL}, {common.DECODED_BATCHES_SQL},
fb AS (
  SELECT run_id, sys_ts, frequency, msg_seq FROM sysfreq WHERE n_readings > 0
  QUALIFY row_number() OVER (PARTITION BY run_id, sys_ts ORDER BY msg_seq DESC) = 1
), withf AS (
  SELECT r.*, b.frequency AS f, b.msg_seq AS source_msg_seq
  FROM requests r ASOF LEFT JOIN fb b ON r.run_id = b.run_id AND r.ts >= b.sys_ts
), decided AS (
  SELECT w.request_id, w.battery_id, w.run_id, w.ts, w.request_type,
         coalesce(w.f, 50.0::DOUBLE) AS frequency_hz, w.source_msg_seq,
         CASE WHEN (w.request_type = 'CHARGE' AND coalesce(w.f, 50.0::DOUBLE) < coalesce(g.nominal_hz, 50.0::DOUBLE))
                OR (w.request_type = 'DISCHARGE' AND coalesce(w.f, 50.0::DOUBLE) >= coalesce(g.nominal_hz, 50.0::DOUBLE))
              THEN 'GRANTED' ELSE 'DENIED' END AS response_type
  FROM withf w LEFT JOIN grid_runs g ON g.run_id = w.run_id
)"""

COORDINATOR_JOB_SQL = DECISIONS_SQL + """
SELECT request_id, battery_id, run_id, ts, request_type, frequency_hz, response_type FROM decided"""

FREQUENCY_ASOF_SQL = DECISIONS_SQL + """
SELECT request_id, run_id, ts, frequency_hz AS frequency, source_msg_seq FROM decided"""

DECISION_WINDOW_COUNTS_SQL = DECISIONS_SQL + """
SELECT run_id, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
       count(*) FILTER (WHERE response_type = 'GRANTED' AND request_type = 'CHARGE')::BIGINT AS approved_charge,
       count(*) FILTER (WHERE response_type = 'DENIED' AND request_type = 'CHARGE')::BIGINT AS denied_charge,
       count(*) FILTER (WHERE response_type = 'GRANTED' AND request_type = 'DISCHARGE')::BIGINT AS approved_discharge,
       count(*) FILTER (WHERE response_type = 'DENIED' AND request_type = 'DISCHARGE')::BIGINT AS denied_discharge
FROM decided GROUP BY ALL"""

SYSTEM_FREQUENCY_SQL = f"""WITH {common.DECODED_BATCHES_SQL}
SELECT msg_seq, run_id, n_readings::INTEGER AS n_readings, frequency, sys_ts FROM sysfreq"""

RESPONSE_WINDOW_COUNTS_SQL = f"""WITH {common.DECODED_RESPONSES_SQL}
SELECT run_id, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
       count(*) FILTER (WHERE response_type = 'GRANTED' AND original_request_type = 'CHARGE')::BIGINT AS approved_charge,
       count(*) FILTER (WHERE response_type = 'DENIED' AND original_request_type = 'CHARGE')::BIGINT AS denied_charge,
       count(*) FILTER (WHERE response_type = 'GRANTED' AND original_request_type = 'DISCHARGE')::BIGINT AS approved_discharge,
       count(*) FILTER (WHERE response_type = 'DENIED' AND original_request_type = 'DISCHARGE')::BIGINT AS denied_discharge,
       count(*)::BIGINT AS total
FROM responses GROUP BY ALL"""

ACTION_WINDOW_COUNTS_SQL = f"""WITH {common.DECODED_ACTIONS_SQL}
SELECT run_id, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
       count(*) FILTER (WHERE action_type = 'CHARGE')::BIGINT AS charge_actions,
       count(*) FILTER (WHERE action_type = 'DISCHARGE')::BIGINT AS discharge_actions
FROM actions GROUP BY ALL"""

FREQUENCY_STATS_SQL = f"""WITH {common.DECODED_BATCHES_SQL}
SELECT run_id, count(*)::BIGINT AS n, avg(frequency) AS avg_frequency,
       median(frequency) AS median_frequency, stddev_samp(frequency) AS stddev_frequency,
       max(frequency) AS max_frequency, min(frequency) AS min_frequency
FROM sysfreq WHERE n_readings > 0 GROUP BY run_id"""

HOURLY_GRANT_MIX_SQL = DECISIONS_SQL + """
SELECT run_id, date_trunc('hour', ts) AS hour, request_type, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE response_type = 'GRANTED')::BIGINT AS granted,
       (count(*) FILTER (WHERE response_type = 'GRANTED'))::DOUBLE / count(*) AS grant_rate
FROM decided GROUP BY ALL"""

TICK_GAPS_SQL = f"""WITH {common.DECODED_BATCHES_SQL},
o AS (
  SELECT run_id, sys_ts AS gap_start,
         lead(sys_ts) OVER (PARTITION BY run_id ORDER BY sys_ts, msg_seq) AS gap_end
  FROM sysfreq WHERE n_readings > 0
)
SELECT run_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM o WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 15"""

ROLLING_FREQUENCY_MEAN_SQL = f"""WITH {common.DECODED_BATCHES_SQL},
f AS (SELECT * FROM sysfreq WHERE n_readings > 0)
SELECT a.msg_seq, a.run_id, a.sys_ts, a.frequency, avg(b.frequency) AS mean_1m, count(*)::BIGINT AS n_1m
FROM f a JOIN f b ON a.run_id = b.run_id AND b.sys_ts <= a.sys_ts
                 AND b.sys_ts > a.sys_ts - INTERVAL 60 SECOND
GROUP BY a.msg_seq, a.run_id, a.sys_ts, a.frequency"""
