"""Battery-side jobs: latency, staleness, actions, state of charge and fleet reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.operators import coordination, fleet, messages
from fleetgrid.operators.scans import previous_row, running_sum
from fleetgrid.operators.stats import exact_median
from fleetgrid.plans import common
from fleetgrid.sources import tables

# Salt used to split a run before ranking its rows, so no run sorts in one task.
RANK_SALTS = 64


def _latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.request_latency(common.requests(spark, data_dir), common.responses(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.current_responses(common.responses(spark, data_dir), common.requests(spark, data_dir))


def _fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_fleet(spark, data_dir)


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of each answered request, stamped at the answer's arrival."""
    return _latency(spark, data_dir)


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that never received a valid response."""
    return fleet.unanswered_requests(common.requests(spark, data_dir), common.responses(spark, data_dir))


def fleet_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses addressed to batteries of the registered fleet."""
    r = fleet.fleet_responses(common.responses(spark, data_dir), _fleet(spark, data_dir))
    return r.select("request_id", "battery_id", "run_id", "ts", "response_type", "original_request_type")


def current_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses marked current or stale against the battery's latest request."""
    return _current(spark, data_dir).select("request_id", "battery_id", "run_id", "ts", "response_type",
                                            "request_type", "is_stale")


def granted_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One action per current granted response, due one packet after the answer."""
    return fleet.granted_actions(_current(spark, data_dir), common.runs(spark, data_dir)).select(
        "request_id", "id", "battery_id", "run_id", "action_type", "action_ts")


def coordinator_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests sent, answered and still open at the end of each 5-second window per run, with latency.

    Open are requests whose answer is still to come.  Their number is the sum
    of all changes so far: one more when an answered request is sent, one less
    when both it and its answer are there.
    """
    asked = common.requests(spark, data_dir).select("request_id", "run_id", "ts")
    came = common.responses(spark, data_dir).select("request_id", F.col("ts").alias("answer_ts"))
    pairs = asked.join(came, "request_id", "left").withColumn(
        "ms", F.expr("(unix_micros(answer_ts) - unix_micros(ts)) div 1000"))
    answered, none = F.col("answer_ts").isNotNull(), F.lit(None).cast("bigint")

    def event(at: str | Column, sent: int, answer: int, change: Column | int, ms: Column) -> Column:
        given = {"at": at, "sent": F.lit(sent), "answered": F.lit(answer), "change": change, "ms": ms}
        return F.struct(*((F.col(v) if isinstance(v, str) else v).alias(k) for k, v in given.items()))

    events = pairs.select("run_id", F.explode(F.array(
        event("ts", 1, 0, answered.cast("int"), none), event("answer_ts", 0, 1, F.lit(0), F.col("ms")),
        event(F.greatest("ts", "answer_ts"), 0, 0, -answered.cast("int"), none))).alias("e")).select("run_id", "e.*")
    window = F.timestamp_micros((F.floor(F.unix_micros("at") / F.lit(5_000_000)) * 5_000_000).cast("bigint"))
    counts = events.where("at is not null").groupBy("run_id", window.alias("window_start")).agg(
        F.sum("sent").alias("sent"), F.sum("answered").alias("answered"), F.sum("change").alias("change"),
        F.avg("ms").alias("mean_latency_ms"), F.max("ms").alias("max_latency_ms"))
    so_far = Window.partitionBy("run_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return counts.where("sent + answered > 0").select(
        "run_id", "window_start", "sent", "answered", F.sum("change").over(so_far).alias("open"), "mean_latency_ms", "max_latency_ms")


def fleet_power_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's load per run and minute in MW, and the most packets that run at one instant.

    A packet runs for packet_time_s until it is reported.  Packets are cut at
    full minutes, so each minute is counted on its own.
    """
    minute_us = 60_000_000
    packets = common.actions(spark, data_dir).join(common.runs(spark, data_dir), "run_id").select(
        "run_id", "action_type", (F.col("packet_power_w") / 1e6).alias("mw"), F.unix_micros("ts").alias("end"),
        (F.unix_micros("ts") - F.round(F.col("packet_time_s") * 1_000_000).cast("bigint")).alias("start")).where("start < end")
    in_minute = lambda c: F.floor(c / F.lit(minute_us))
    cut = packets.withColumn("m", F.explode(F.sequence(in_minute(F.col("start")), in_minute(F.col("end") - 1)))).select(
        "run_id", "m", "action_type", "mw", F.greatest("start", F.col("m") * minute_us).alias("start"),
        F.least("end", (F.col("m") + 1) * minute_us).alias("end"))
    edges = cut.select("run_id", "m", "action_type", (F.col("mw") * (F.col("end") - F.col("start")) / minute_us).alias("mw"), F.explode(
        F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))
    ).alias("e")).groupBy("run_id", "m", "action_type", "e.at").agg(
        F.sum("e.n").alias("n"), F.sum(F.when(F.col("e.n") > 0, F.col("mw")).otherwise(0.0)).alias("mw"))
    running = F.sum("n").over(Window.partitionBy("run_id", "m", "action_type").orderBy("at"))
    of = lambda kind, column: F.when(F.col("action_type") == kind, F.col(column))
    return edges.withColumn("running", running).groupBy("run_id", F.timestamp_micros(F.col("m") * minute_us).alias("minute")).agg(
        *(F.coalesce(F.sum(of(k, "mw")), F.lit(0.0)).alias(f"{k.lower()}_mw") for k in ("CHARGE", "DISCHARGE")),
        F.coalesce(F.max(of("CHARGE", "running")), F.lit(0)).alias("peak_charging"),
        F.coalesce(F.max(of("DISCHARGE", "running")), F.lit(0)).alias("peak_discharging"))


def packet_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid and battery energy of every reported action."""
    return fleet.packet_energy(common.actions(spark, data_dir), common.runs(spark, data_dir))


def state_of_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of charge of each registered battery after every reported action."""
    e = packet_energy(spark, data_dir)
    soc = fleet.state_of_charge(e, _fleet(spark, data_dir), "ts", ["msg_seq"])
    return soc.select("msg_seq", "battery_id", "ts", "action_type", "soc_after")


def battery_fleet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-fleet responses -> current grants -> actions one packet later -> state of charge."""
    fl = _fleet(spark, data_dir)
    own = fleet.fleet_responses(common.responses(spark, data_dir), fl)
    cur = fleet.current_responses(own, common.requests(spark, data_dir))
    acts = fleet.granted_actions(cur, common.runs(spark, data_dir))
    acts = acts.withColumn("battery_kwh", fleet.battery_kwh(
        F.col("action_type"), F.col("packet_power_w"), F.col("packet_time_s")))
    soc = fleet.state_of_charge(acts, fl, "action_ts", ["request_id"])
    return soc.select("request_id", "battery_id", "run_id", "action_ts", "action_type", "soc_after")


def battery_fleet_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the battery side's outputs: derived actions as wire JSON, request
    latencies (before the staleness filter) and the final state of charge of
    every registered battery, the initial one where it never acted."""
    base = out_dir.rstrip("/")
    acts = battery_fleet_job(spark, data_dir)
    wire_actions = messages.encode_actions(acts)
    paths = {"actions": f"{base}/actions", "latency": f"{base}/latency", "final_soc": f"{base}/final_soc"}
    wire_actions.write.mode("overwrite").parquet(paths["actions"])
    _latency(spark, data_dir).write.mode("overwrite").parquet(paths["latency"])
    last = acts.groupBy("battery_id").agg(
        F.max_by("soc_after", F.struct("action_ts", "request_id")).alias("last_soc"))
    final = _fleet(spark, data_dir).join(last, "battery_id", "left").select(
        "battery_id", F.coalesce("last_soc", "initial_soc").alias("soc"))
    final.write.mode("overwrite").parquet(paths["final_soc"])
    return paths


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean request latency per run."""
    return _latency(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"), F.avg("latency_ms").alias("mean_latency_ms"))


def action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total charge and discharge actions per run, from the 5-second summaries."""
    w = coordination.action_counts(common.actions(spark, data_dir))
    return w.groupBy("run_id").agg(F.sum("charge_actions").alias("charge_sum"),
                                   F.sum("discharge_actions").alias("discharge_sum"))


def run_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: charge and discharge packets and the net energy moved (zeros without actions)."""
    e = packet_energy(spark, data_dir).groupBy("run_id").agg(
        F.count_if(F.col("action_type") == "CHARGE").alias("charge_packets"),
        F.count_if(F.col("action_type") == "DISCHARGE").alias("discharge_packets"),
        F.sum("grid_gws").alias("net_grid_gws"), F.sum("battery_kwh").alias("net_battery_kwh"))
    runs = tables.read_runs(spark, data_dir).select("run_id")
    return runs.join(e, "run_id", "left").select(
        "run_id", F.coalesce("charge_packets", F.lit(0)).cast("long").alias("charge_packets"),
        F.coalesce("discharge_packets", F.lit(0)).cast("long").alias("discharge_packets"),
        F.coalesce("net_grid_gws", F.lit(0.0)).alias("net_grid_gws"),
        F.coalesce("net_battery_kwh", F.lit(0.0)).alias("net_battery_kwh"))


def stale_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: answered requests, how many were stale, and stale grants."""
    c = _current(spark, data_dir)
    return c.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if("is_stale").alias("stale"),
        F.count_if(F.col("is_stale") & (F.col("response_type") == "GRANTED")).alias("stale_granted")
    ).withColumn("stale_rate", F.col("stale") / F.col("responses"))


def _request_gaps(requests: DataFrame, by: list[str]) -> DataFrame:
    prev = previous_row(requests, by, "ts", ["msg_seq"], {"ts": F.col("ts")}, "_prev",
                        fleet.BATTERY_BUCKET_SECONDS)
    gap = (F.unix_micros("ts") - F.unix_micros(F.col("_prev")["ts"])) / F.lit(1e6)
    return prev.where(F.col("_prev").isNotNull()).withColumn("gap_s", gap).drop("_prev")


def request_interval_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed gaps between a battery's consecutive requests against the configured interval."""
    gaps = _request_gaps(common.requests(spark, data_dir), ["battery_id", "run_id"])
    runs = tables.read_runs(spark, data_dir).select("run_id", F.col("request_interval_s").alias("configured_s"))
    g = gaps.join(runs, "run_id", "inner")
    counts = g.groupBy("run_id", "configured_s").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.count_if(F.col("gap_s") < F.col("configured_s") / 2).alias("too_fast"))
    med = exact_median(g, ["run_id"], "gap_s", "median_gap_s")
    return counts.join(med, "run_id").select(
        "run_id", "n_gaps", "median_gap_s", "configured_s",
        (F.col("median_gap_s") / F.col("configured_s")).alias("ratio"), "too_fast")


def battery_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per battery: requests, granted, denied, stale, unanswered, actions and median request gap."""
    reqs = common.requests(spark, data_dir)
    resps = common.responses(spark, data_dir)
    base = reqs.groupBy("battery_id").agg(F.count(F.lit(1)).alias("requests"))
    cur = fleet.current_responses(resps, reqs).groupBy("battery_id").agg(
        F.count_if(F.col("response_type") == "GRANTED").alias("granted"),
        F.count_if(F.col("response_type") == "DENIED").alias("denied"),
        F.count_if("is_stale").alias("stale"))
    un = fleet.unanswered_requests(reqs, resps).groupBy("battery_id").agg(
        F.count(F.lit(1)).alias("unanswered"))
    acts = common.actions(spark, data_dir).groupBy("battery_id").agg(F.count(F.lit(1)).alias("actions"))
    med = exact_median(_request_gaps(reqs, ["battery_id"]), ["battery_id"], "gap_s", "median_gap_s")
    out = base
    for part in (cur, un, acts, med):
        out = out.join(part, "battery_id", "left")
    return out.select("battery_id", "requests",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("granted", "denied", "stale", "unanswered", "actions")],
                      "median_gap_s")


def fleet_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured fleet size against registered and actually requesting batteries per run."""
    runs = tables.read_runs(spark, data_dir).select(
        "run_id", (F.col("pods").cast("long") * F.col("batteries_per_pod")).alias("configured"))
    fl = _fleet(spark, data_dir).select("run_id", "battery_id")
    reg = fl.groupBy("run_id").agg(F.count_distinct("battery_id").alias("registered"))
    asking = common.requests(spark, data_dir).select("run_id", "battery_id").distinct()
    req = asking.groupBy("run_id").agg(F.count(F.lit(1)).alias("requesting"))
    unreg = asking.join(fl, ["run_id", "battery_id"], "left_anti").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("unregistered"))
    out = runs.join(reg, "run_id", "left").join(req, "run_id", "left").join(unreg, "run_id", "left")
    return out.select("run_id", "configured",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("registered", "requesting", "unregistered")])


def orphan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid responses without a valid request of that id, or for another battery."""
    r = common.responses(spark, data_dir)
    q = common.requests(spark, data_dir).select("request_id", F.col("battery_id").alias("req_battery"),
                                                F.lit(True).alias("_has"))
    j = r.join(q, "request_id", "left")
    issue = (F.when(F.col("_has").isNull(), "no_request")
             .when(F.col("req_battery") != F.col("battery_id"), "battery_mismatch"))
    return j.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "request_id", "battery_id", "run_id", "ts", "issue")


def denial_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive DENIED answers per battery (stale answers included)."""
    c = _current(spark, data_dir).select("battery_id", "ts", "request_id", "response_type")
    c = c.withColumn("_not_denied", F.when(F.col("response_type") != "DENIED", 1).otherwise(0))
    seg = running_sum(c, ["battery_id"], "ts", ["request_id"], "_not_denied", "_seg",
                      fleet.BATTERY_BUCKET_SECONDS)
    streaks = seg.where(F.col("response_type") == "DENIED").groupBy("battery_id", "_seg").agg(
        F.count(F.lit(1)).alias("len"), F.min(F.struct("ts", "request_id")).alias("first"),
        F.max(F.struct("ts", "request_id")).alias("last"))
    best = streaks.groupBy("battery_id").agg(F.max_by(
        F.struct("len", F.col("first.ts").alias("s"), F.col("last.ts").alias("e")),
        F.struct("len", (-F.unix_micros(F.col("first.ts"))).alias("neg_start"),
                 F.col("first.request_id").alias("_rid_order"))).alias("b"))
    counts = c.groupBy("battery_id").agg(F.count(F.lit(1)).alias("responses"))
    return counts.join(best, "battery_id", "left").select(
        "battery_id", "responses", F.coalesce(F.col("b.len"), F.lit(0)).cast("long").alias("longest_denied"),
        F.col("b.s").alias("streak_start"), F.col("b.e").alias("streak_end"))


def fleet_soc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of charge per registered battery, summarised by run and charge band."""
    fl = _fleet(spark, data_dir)
    soc = fleet.state_of_charge(packet_energy(spark, data_dir), fl, "ts", ["msg_seq"])
    last = soc.groupBy("battery_id").agg(F.max_by("soc_after", F.struct("ts", "msg_seq")).alias("last_soc"),
                                         F.lit(True).alias("_acted"))
    runs = common.runs(spark, data_dir).select("run_id", "soc_low", "soc_high")
    b = fl.select("battery_id", "run_id", "initial_soc").join(last, "battery_id", "left").join(
        runs, "run_id", "left")
    final = F.when(F.col("_acted").isNotNull(), F.col("last_soc")).otherwise(F.col("initial_soc"))
    b = b.withColumn("final_soc", final)
    s, lo, hi = F.col("final_soc"), F.col("soc_low"), F.col("soc_high")
    band = F.when(s.isNull(), None).when(s < lo, "below").when(s > hi, "above").otherwise("inside")
    return b.withColumn("band", band).groupBy("run_id", "band").agg(
        F.count(F.lit(1)).alias("batteries"), F.avg("final_soc").alias("mean_soc"),
        F.count_if((s < 0) | (s > 1)).alias("out_of_range"))


def request_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge band and charge probability of each registered battery's initial SoC."""
    return fleet.request_policy(_fleet(spark, data_dir), common.runs(spark, data_dir))


def top_latency_requests(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k slowest answered requests of each run (latency desc, then request id)."""
    lat = _latency(spark, data_dir)
    order = [F.col("latency_ms").desc(), F.col("request_id").asc()]
    salted = lat.withColumn("_salt", F.pmod(F.xxhash64("request_id"), F.lit(RANK_SALTS)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("run_id", "_salt").orderBy(*order)))
    cand = local.where(F.col("_r") <= k)
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("run_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "run_id", F.col("rank").cast("int").alias("rank"), "request_id", "battery_id", "latency_ms")


def hot_battery_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k batteries sending most requests, their share and observed against configured rate."""
    reqs = common.requests(spark, data_dir)
    per = reqs.groupBy("battery_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.min_by("run_id", F.struct("ts", "msg_seq")).alias("_run"))
    top = per.orderBy(F.col("requests").desc(), F.col("battery_id").asc()).limit(k)
    total = reqs.agg(F.count(F.lit(1)).alias("_total"))
    both = top.unionByName(total, allowMissingColumns=True)
    whole = Window.partitionBy()
    both = both.withColumn("_all", F.max("_total").over(whole)).where(F.col("battery_id").isNotNull())
    runs = tables.read_runs(spark, data_dir).select(F.col("run_id").alias("_run"), "request_interval_s")
    both = both.join(runs, "_run", "left")
    span = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1e6)
    ranked = both.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(F.col("requests").desc(), F.col("battery_id").asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "battery_id", "requests",
        (F.col("requests") / F.col("_all")).alias("share"), span.alias("span_s"),
        F.when(span > 0, F.col("requests") * 60 / span).alias("rate_per_min"),
        (F.lit(60.0) / F.col("request_interval_s")).alias("configured_per_min"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 latency per run (rank error far below 1% of n)."""
    lat = _latency(spark, data_dir)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], 10000)
    return lat.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "run_id", "n", F.col("q")[0].cast("long").alias("p50_ms"), F.col("q")[1].cast("long").alias("p90_ms"),
        F.col("q")[2].cast("long").alias("p99_ms"))


def approx_active_batteries(spark: SparkSession, data_dir: str, exact_below: int = 200) -> DataFrame:
    """Approximate distinct requesting batteries per run and minute.

    A HyperLogLog sketch (1% standard error) estimates every group; groups
    whose estimate is small are recounted exactly, so small counts are exact
    while large groups never ship their distinct ids.
    """
    reqs = common.requests(spark, data_dir).select("run_id", F.date_trunc("minute", "ts").alias("minute"),
                                                    "battery_id")
    est = reqs.groupBy("run_id", "minute").agg(F.approx_count_distinct("battery_id", 0.01).alias("est"))
    small = est.where(F.col("est") < exact_below).select("run_id", "minute")
    exact = (reqs.join(small, ["run_id", "minute"], "left_semi").distinct()
             .groupBy("run_id", "minute").agg(F.count(F.lit(1)).alias("exact")))
    return est.join(exact, ["run_id", "minute"], "left").select(
        "run_id", "minute", F.coalesce("exact", "est").cast("long").alias("active"))


def _pow2(b: Column) -> Column:
    """2**b as a long (exact: powers of two are exact doubles)."""
    return F.pow(F.lit(2.0), b).cast("long")


def _log2_floor(x: Column) -> Column:
    """floor(log2(x)) for a positive long, corrected so it is exact on integers."""
    b = F.floor(F.log2(x.cast("double"))).cast("int")
    b = F.when(_pow2(b) > x, b - 1).otherwise(b)
    return F.when(_pow2(b + 1) <= x, b + 1).otherwise(b)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request latency per run in power-of-two millisecond buckets (bucket 0 also holds <= 0 ms)."""
    lat = _latency(spark, data_dir)
    x = F.col("latency_ms")
    bucket = F.when(x <= 0, F.lit(0)).otherwise(_log2_floor(x))
    return lat.groupBy("run_id", bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n")).select(
        "run_id", "bucket", F.when(F.col("bucket") == 0, F.lit(0).cast("long")).otherwise(
            _pow2(F.col("bucket"))).alias("lower_ms"), "n")


# Reference SQL (DuckDB) for the battery-side jobs, over the raw tables.
_DECODED = f"WITH {common.DECODED_REQUESTS_SQL}, {common.DECODED_RESPONSES_SQL}"

LATENCY_ROWS_SQL = _DECODED + """,
lat AS (
  SELECT q.request_id, q.battery_id, q.run_id, s.ts,
         CAST(trunc((epoch_us(s.ts) - epoch_us(q.ts)) / 1000.0) AS BIGINT) AS latency_ms
  FROM requests q JOIN responses s ON s.request_id = q.request_id
)"""

REQUEST_LATENCY_SQL = LATENCY_ROWS_SQL + "\nSELECT * FROM lat"

COORDINATOR_BACKLOG_SQL = _DECODED + """, a AS (
  SELECT q.run_id, q.ts, s.ts AS answer_ts,
         trunc((epoch_us(s.ts) - epoch_us(q.ts)) / 1000)::BIGINT AS ms
  FROM requests q LEFT JOIN responses s USING (request_id)
), w AS (
  SELECT run_id, time_bucket(INTERVAL 5 SECOND, ts) AS window_start, 1 AS sent, 0 AS answered, NULL AS ms FROM a
  UNION ALL SELECT run_id, time_bucket(INTERVAL 5 SECOND, answer_ts), 0, 1, ms FROM a WHERE answer_ts IS NOT NULL
), g AS (
  SELECT run_id, window_start, sum(sent)::BIGINT AS sent, sum(answered)::BIGINT AS answered, avg(ms) AS mean_latency_ms,
         max(ms)::BIGINT AS max_latency_ms
  FROM w GROUP BY ALL
)
SELECT run_id, window_start, sent, answered,
       (SELECT count(*) FROM a WHERE a.run_id = g.run_id AND a.ts < g.window_start + INTERVAL 5 SECOND
        AND a.answer_ts >= g.window_start + INTERVAL 5 SECOND)::BIGINT AS open, mean_latency_ms, max_latency_ms
FROM g"""

UNANSWERED_REQUESTS_SQL = _DECODED + """
SELECT request_id, battery_id, run_id, ts, request_type FROM requests
WHERE request_id NOT IN (SELECT request_id FROM responses)"""

LATENCY_STATS_SQL = LATENCY_ROWS_SQL + """
SELECT run_id, count(*)::BIGINT AS n, min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms,
       avg(latency_ms) AS mean_latency_ms
FROM lat GROUP BY run_id"""

LATENCY_HISTOGRAM_SQL = LATENCY_ROWS_SQL + """,
b AS (SELECT run_id, CASE WHEN latency_ms <= 0 THEN 0 ELSE CAST(floor(log2(latency_ms)) AS INTEGER) END AS bucket FROM lat)
SELECT run_id, bucket, CASE WHEN bucket = 0 THEN 0 ELSE CAST(2 ** bucket AS BIGINT) END AS lower_ms,
       count(*)::BIGINT AS n
FROM b GROUP BY ALL"""

TOP_LATENCY_REQUESTS_SQL = LATENCY_ROWS_SQL + """
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY latency_ms DESC, request_id) AS INTEGER) AS rank,
       request_id, battery_id, latency_ms
FROM lat QUALIFY rank <= 100"""

FLEET_RESPONSES_SQL = _DECODED + """
SELECT request_id, battery_id, run_id, ts, response_type, original_request_type FROM responses
WHERE battery_id IN (SELECT battery_id FROM battery_fleet)"""

CURRENT_ROWS_SQL = _DECODED + """,
j AS (
  SELECT s.request_id, s.battery_id, q.run_id, s.ts, s.response_type, q.request_type
  FROM responses s JOIN requests q ON q.request_id = s.request_id
), lq AS (
  SELECT battery_id, ts, request_id AS latest_id FROM requests
  QUALIFY row_number() OVER (PARTITION BY battery_id, ts ORDER BY msg_seq DESC) = 1
), cur AS (
  SELECT j.request_id, j.battery_id, j.run_id, j.ts, j.response_type, j.request_type,
         coalesce(l.latest_id <> j.request_id, true) AS is_stale
  FROM j ASOF LEFT JOIN lq l ON j.battery_id = l.battery_id AND j.ts >= l.ts
)"""

CURRENT_RESPONSES_SQL = CURRENT_ROWS_SQL + "\nSELECT * FROM cur"

GRANTED_ACTIONS_SQL = CURRENT_ROWS_SQL + """
SELECT c.request_id, c.battery_id AS id, c.battery_id, c.run_id, c.request_type AS action_type,
       c.ts + to_microseconds(CAST(g.packet_time_s * 1000000 AS BIGINT)) AS action_ts
FROM cur c JOIN grid_runs g ON g.run_id = c.run_id
WHERE NOT c.is_stale AND c.response_type = 'GRANTED'"""

STALE_RESPONSE_RATE_SQL = CURRENT_ROWS_SQL + """
SELECT run_id, count(*)::BIGINT AS responses, count(*) FILTER (WHERE is_stale)::BIGINT AS stale,
       count(*) FILTER (WHERE is_stale AND response_type = 'GRANTED')::BIGINT AS stale_granted,
       (count(*) FILTER (WHERE is_stale))::DOUBLE / count(*) AS stale_rate
FROM cur GROUP BY run_id"""

DENIAL_STREAKS_SQL = CURRENT_ROWS_SQL + """,
g AS (
  SELECT *, sum(CASE WHEN response_type <> 'DENIED' THEN 1 ELSE 0 END)
            OVER (PARTITION BY battery_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS seg
  FROM cur
), st AS (
  SELECT battery_id, seg, count(*) AS len, min(ts) AS s, max(ts) AS e
  FROM g WHERE response_type = 'DENIED' GROUP BY ALL
), best AS (
  SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY battery_id ORDER BY len DESC, s) = 1
), n AS (SELECT battery_id, count(*)::BIGINT AS responses FROM cur GROUP BY ALL)
SELECT n.battery_id, n.responses, coalesce(best.len, 0)::BIGINT AS longest_denied,
       best.s AS streak_start, best.e AS streak_end
FROM n LEFT JOIN best ON best.battery_id = n.battery_id"""

ORPHAN_RESPONSES_SQL = _DECODED + """
SELECT s.request_id, s.battery_id, s.run_id, s.ts,
       CASE WHEN q.request_id IS NULL THEN 'no_request' ELSE 'battery_mismatch' END AS issue
FROM responses s LEFT JOIN requests q ON q.request_id = s.request_id
WHERE q.request_id IS NULL OR q.battery_id <> s.battery_id"""

PACKET_ENERGY_ROWS_SQL = f"WITH {common.DECODED_ACTIONS_SQL}" + """,
pe AS (
  SELECT a.msg_seq, a.run_id, a.battery_id, a.ts, a.action_type,
         CASE a.action_type WHEN 'CHARGE' THEN -1 ELSE 1 END * g.packet_power_w * g.packet_time_s / 1e9 AS grid_gws,
         CASE a.action_type WHEN 'CHARGE' THEN 1 ELSE -1 END * g.packet_power_w * g.packet_time_s / 3.6e6 AS battery_kwh
  FROM actions a JOIN grid_runs g ON g.run_id = a.run_id
)"""

PACKET_ENERGY_SQL = PACKET_ENERGY_ROWS_SQL + "\nSELECT * FROM pe"

STATE_OF_CHARGE_SQL = PACKET_ENERGY_ROWS_SQL + """,
f AS (SELECT DISTINCT battery_id, initial_soc, capacity_kwh FROM battery_fleet)
SELECT pe.msg_seq, pe.battery_id, pe.ts, pe.action_type,
       f.initial_soc + sum(pe.battery_kwh) OVER (PARTITION BY pe.battery_id ORDER BY pe.ts, pe.msg_seq
                                                 ROWS UNBOUNDED PRECEDING) / f.capacity_kwh AS soc_after
FROM pe JOIN f ON f.battery_id = pe.battery_id"""

RUN_ENERGY_BALANCE_SQL = PACKET_ENERGY_ROWS_SQL + """
SELECT g.run_id,
       count(pe.msg_seq) FILTER (WHERE pe.action_type = 'CHARGE')::BIGINT AS charge_packets,
       count(pe.msg_seq) FILTER (WHERE pe.action_type = 'DISCHARGE')::BIGINT AS discharge_packets,
       coalesce(sum(pe.grid_gws), 0.0)::DOUBLE AS net_grid_gws,
       coalesce(sum(pe.battery_kwh), 0.0)::DOUBLE AS net_battery_kwh
FROM grid_runs g LEFT JOIN pe ON pe.run_id = g.run_id GROUP BY g.run_id"""

FLEET_SIZE_CHECK_SQL = f"WITH {common.DECODED_REQUESTS_SQL}" + """,
asking AS (SELECT DISTINCT run_id, battery_id FROM requests)
SELECT g.run_id, (g.pods::BIGINT * g.batteries_per_pod) AS configured,
       (SELECT count(DISTINCT f.battery_id) FROM battery_fleet f WHERE f.run_id = g.run_id)::BIGINT AS registered,
       (SELECT count(*) FROM asking a WHERE a.run_id = g.run_id)::BIGINT AS requesting,
       (SELECT count(*) FROM asking a WHERE a.run_id = g.run_id AND NOT EXISTS (
           SELECT 1 FROM battery_fleet f WHERE f.run_id = a.run_id AND f.battery_id = a.battery_id)
       )::BIGINT AS unregistered
FROM grid_runs g"""
