"""Battery side: latency, own-fleet filter, staleness, granted actions, state of charge.

Batteries act on a response only when it answers their latest request; a
response to an older request is stale.  Energy is counted in packets of
``packet_power_w * packet_time_s`` joules: on the battery side in kWh,
positive for CHARGE; on the grid side in GW·s, negative for CHARGE.  State of
charge is not clamped, so it may leave [0, 1], which the reports make visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.config import JOULES_PER_GWS, JOULES_PER_KWH
from fleetgrid.operators.scans import next_row, running_sum

# Time buckets for scans keyed by battery: one battery may send a large share
# of all requests, so its history is split into buckets of this many seconds.
BATTERY_BUCKET_SECONDS = 3600


def request_latency(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answered requests with the round trip in whole milliseconds (truncated toward zero).

    Joined on the request id, a uniformly spread key; negative latencies from
    disagreeing clocks are kept.  ``ts`` is the response time and ``run_id``
    and ``battery_id`` are the request's.
    """
    r = requests.select("request_id", "battery_id", "run_id", F.col("ts").alias("req_ts"))
    s = responses.select("request_id", F.col("ts").alias("ts"))
    diff = F.unix_micros("ts") - F.unix_micros("req_ts")
    # Integral division truncates toward zero, also for negative differences.
    return r.join(s, "request_id", "inner").select(
        "request_id", "battery_id", "run_id", "ts", diff.alias("_d")).select(
        "request_id", "battery_id", "run_id", "ts", F.expr("_d div 1000").alias("latency_ms"))


def unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests with no valid response of the same id at any time."""
    return requests.join(responses.select("request_id"), "request_id", "left_anti").select(
        "request_id", "battery_id", "run_id", "ts", "request_type")


def fleet_responses(responses: DataFrame, fleet: DataFrame) -> DataFrame:
    """Responses addressed to registered batteries (exact id match, each response once)."""
    ids = fleet.select("battery_id").distinct()
    return responses.join(ids, "battery_id", "left_semi")


def current_responses(responses: DataFrame, requests: DataFrame,
                      bucket_seconds: int = BATTERY_BUCKET_SECONDS) -> DataFrame:
    """Each response joined to its request, flagged stale unless it answers the
    latest request of the battery it is addressed to.

    The latest request at time t is the one with the greatest (ts, msg_seq) at
    or before t.  So a response at t answers the latest request exactly when
    its request came from the same battery at or before t, and the battery's next request, in
    (ts, msg_seq) order, was sent after t or not at all.  The next request
    comes from a bucketed scan over each battery's requests, so a battery
    sending a large share of all requests is spread over its time buckets.
    """
    req = requests.select("request_id", "battery_id", "run_id", "request_type", "ts", "msg_seq")
    timed = next_row(req.where(F.col("ts").isNotNull()), ["battery_id"], "ts", ["msg_seq"],
                     {"ts": F.col("ts")}, "_next", bucket_seconds)
    untimed = req.where(F.col("ts").isNull()).withColumn("_next", F.lit(None).cast("struct<ts:timestamp>"))
    req = timed.unionByName(untimed).select(
        "request_id", "battery_id", "run_id", "request_type", F.col("ts").alias("req_ts"),
        F.col("_next")["ts"].alias("next_req_ts"))
    resp = responses.select("request_id", F.col("battery_id").alias("resp_battery_id"), "ts",
                            "response_type", F.col("msg_seq").alias("resp_seq"))
    joined = resp.join(req, "request_id", "inner")
    current = (F.col("resp_battery_id") == F.col("battery_id")) & (F.col("req_ts") <= F.col("ts")) & (
        F.col("next_req_ts").isNull() | (F.col("next_req_ts") > F.col("ts")))
    stale = ~F.coalesce(current, F.lit(False))
    return joined.select("request_id", F.col("resp_battery_id").alias("battery_id"), "run_id", "ts", "response_type",
                         "request_type", stale.alias("is_stale"), "resp_seq")


def granted_actions(current: DataFrame, runs: DataFrame) -> DataFrame:
    """One action per current GRANTED response, of the requested type, one packet later.

    ``id`` is the battery id, as batteries send it; requests of unknown runs
    are dropped.
    """
    g = current.where(~F.col("is_stale") & (F.col("response_type") == "GRANTED"))
    g = g.join(runs.select("run_id", "packet_time_s", "packet_power_w"), "run_id", "inner")
    action_ts = F.timestamp_micros(
        F.unix_micros("ts") + (F.col("packet_time_s") * F.lit(1_000_000)).cast("long"))
    return g.select("request_id", F.col("battery_id").alias("id"), "battery_id", "run_id",
                    F.col("request_type").alias("action_type"), action_ts.alias("action_ts"),
                    "packet_time_s", "packet_power_w")


def battery_kwh(action_type: Column, power_w: Column, time_s: Column) -> Column:
    """Battery-side energy of one packet: +kWh when charging, -kWh when discharging."""
    kwh = power_w * time_s / F.lit(JOULES_PER_KWH)
    return F.when(action_type == "CHARGE", kwh).when(action_type == "DISCHARGE", -kwh)


def grid_gws(action_type: Column, power_w: Column, time_s: Column) -> Column:
    """Grid-side energy of one packet: -GW·s when a battery charges, +GW·s when it discharges."""
    gws = power_w * time_s / F.lit(JOULES_PER_GWS)
    return F.when(action_type == "CHARGE", -gws).when(action_type == "DISCHARGE", gws)


def packet_energy(actions: DataFrame, runs: DataFrame) -> DataFrame:
    """Grid GW·s and battery kWh of each decoded action, from its run's packet size."""
    j = actions.join(runs.select("run_id", "packet_power_w", "packet_time_s"), "run_id", "inner")
    t, p, d = F.col("action_type"), F.col("packet_power_w"), F.col("packet_time_s")
    return j.select("msg_seq", "run_id", "battery_id", "ts", "action_type",
                    grid_gws(t, p, d).alias("grid_gws"), battery_kwh(t, p, d).alias("battery_kwh"))


def state_of_charge(energy: DataFrame, fleet: DataFrame, time_col: str, tiebreak: list[str],
                    bucket_seconds: int = BATTERY_BUCKET_SECONDS) -> DataFrame:
    """Add ``soc_after`` = initial SoC + running kWh / capacity, per battery.

    ``energy`` carries battery_id, ``battery_kwh`` and the ordering columns;
    batteries missing from ``fleet`` are dropped.  Not clamped.
    """
    f = fleet.select("battery_id", "initial_soc", "capacity_kwh").dropDuplicates(["battery_id"])
    j = energy.join(f, "battery_id", "inner")
    summed = running_sum(j, ["battery_id"], time_col, tiebreak, "battery_kwh", "_cum_kwh", bucket_seconds)
    return summed.withColumn(
        "soc_after", F.col("initial_soc") + F.col("_cum_kwh") / F.col("capacity_kwh")).drop("_cum_kwh")


def request_policy(fleet: DataFrame, runs: DataFrame, seed: int = 0) -> DataFrame:
    """Charge band of each battery's SoC and the probability its next request charges.

    Below the band a battery asks to charge, above it to discharge; inside
    (bounds included) it charges with probability (soc - lo) / (hi - lo), which
    rises with SoC exactly as the scheme specifies.  The uniform draw comes
    from a hash of the battery id and ``seed``, so reruns agree.
    """
    j = fleet.select("battery_id", "run_id", F.col("initial_soc").alias("soc")).dropDuplicates(
        ["battery_id"]).join(runs.select("run_id", "soc_low", "soc_high"), "run_id", "left")
    lo, hi, soc = F.col("soc_low"), F.col("soc_high"), F.col("soc")
    band = F.when(soc.isNull(), None).when(soc < lo, "below").when(soc > hi, "above").otherwise("inside")
    prob = (F.when(soc.isNull(), None).when(soc < lo, 1.0).when(soc > hi, 0.0)
            .otherwise((soc - lo) / (hi - lo)))
    draw = (F.pmod(F.xxhash64(F.col("battery_id"), F.lit(seed)), F.lit(1 << 53)).cast("double")
            / F.lit(float(1 << 53)))
    rtype = (F.when(soc.isNull(), None).when(band == "below", "CHARGE").when(band == "above", "DISCHARGE")
             .when(draw < prob, "CHARGE").otherwise("DISCHARGE"))
    bad_band = F.when((lo.isNotNull() & hi.isNotNull()) & (lo >= hi),
                      F.raise_error(F.lit("charge band needs soc_low < soc_high")))
    return j.select("battery_id", "run_id", "soc", band.alias("band"), prob.alias("charge_probability"),
                    F.coalesce(bad_band, rtype).alias("request_type"))
