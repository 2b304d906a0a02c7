"""Grid side: replayed readings, ticks, inertia, action energy and the ledger.

A tick is the set of a run's readings taken at one instant (one per
location).  Battery actions are applied by the first tick at or after them.
Energy is carried between ticks in whole packets, so sums are exact integers
and only the final conversion to GW·s uses floating point.

The closed-loop ledger follows the scheme's rule, including its direction:
discharging *lowers* the adjusted frequency (f' = f - E / (2 pi f0 H)), the
mirror of the grant rule, and carried energy resets after the adjusted
frequency crosses or reaches nominal.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgrid.config import JOULES_PER_GWS, NOMINAL_HZ
from fleetgrid.operators.asof import asof_join

# The ledger fold runs in Python workers; shipping this module's functions by
# value lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tick-level series hold one row per grid instant (8,640 a day per run at a
# 10 s cadence) whatever the fleet size, so ordered windows over a run's ticks
# stay small; the fleet-sized tables are reduced to ticks before any such window.


def scan_pmu(pmu: DataFrame) -> DataFrame:
    """Typed recorded readings: parsed reading time and a usable flag."""
    from fleetgrid.functions.wire import iso_instant
    t = iso_instant(F.col("timestamp"))
    return pmu.select(
        "file_name", "position", "run_id", t.alias("reading_time"), "location", "frequency",
        "voltage", "current", "consumption", "production",
        (t.isNotNull() & F.col("frequency").isNotNull()).alias("usable"))


def tick_times(scanned: DataFrame) -> DataFrame:
    """Each run's ticks, numbered from 1 in time order: run_id, batch_id, tick_time.

    Only distinct instants are ordered, never the readings themselves.
    """
    times = scanned.where("usable").select("run_id", F.col("reading_time").alias("tick_time")).distinct()
    number = F.row_number().over(Window.partitionBy("run_id").orderBy("tick_time"))
    return times.select("run_id", number.cast("long").alias("batch_id"), "tick_time")


def tick_readings(scanned: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per usable reading of the given ticks, with file_name and position."""
    readings = scanned.where("usable").withColumnRenamed("reading_time", "tick_time")
    return readings.join(ticks.select("run_id", "batch_id", "tick_time"), ["run_id", "tick_time"]).select(
        "run_id", "batch_id", "tick_time", "file_name", "position", "location", "frequency")


def tick_batches(scanned: DataFrame) -> DataFrame:
    """Ticks with their readings as an array, sorted by location, then position."""
    fields = ("location", "frequency", "voltage", "current", "consumption", "production")
    reading = F.struct("location", "position", *fields[1:])
    grouped = scanned.where("usable").groupBy("run_id", F.col("reading_time").alias("tick_time")).agg(
        F.array_sort(F.collect_list(reading)).alias("_r"))
    return tick_times(scanned).join(grouped, ["run_id", "tick_time"]).select(
        "run_id", "batch_id", "tick_time", F.size("_r").cast("int").alias("n_readings"),
        F.transform("_r", lambda r: F.struct(*[r[c].alias(c) for c in fields])).alias("readings"))


def published_hour() -> Column:
    """HourUTC as an instant, whatever the session's time zone; null if it does not parse."""
    return F.try_to_timestamp(F.concat("HourUTC", F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def inertia_hours(inertia: DataFrame) -> DataFrame:
    """Published hours with a DK2 value; identical rows once."""
    return (inertia.distinct().select(published_hour().alias("hour_utc"), F.col("InertiaDK2GWs").alias("dk2"))
            .where(F.col("hour_utc").isNotNull() & F.col("dk2").isNotNull()))


def inertia_asof(ticks: DataFrame, hours: DataFrame) -> DataFrame:
    """Add hour_utc and inertia_gws: the DK2 value of the latest hour at or before the tick.

    The series (8,760 rows a year) is filled forward once, so that every clock
    hour up to the last published one has its values; ticks then join on their
    clock hour.  Later ticks take the last value, earlier ones 0.
    """
    def clock_hour(micros: Column) -> Column:
        return F.floor(micros / F.lit(3_600_000_000))

    start, until = F.unix_micros("hour_utc"), F.unix_micros("_until")
    filled = (hours.withColumn("_until", F.lead("hour_utc").over(Window.orderBy("hour_utc", "dk2")))
              .where(F.col("_until") > F.col("hour_utc"))
              .select(F.struct("hour_utc", "dk2").alias("_h"),
                      F.explode(F.sequence(clock_hour(start), clock_hour(until - 1))).alias("_clock"))
              .groupBy("_clock").agg(F.collect_list("_h").alias("_hours")))
    last = hours.agg(F.max(F.struct("hour_utc", "dk2"))).scalar()
    joined = ticks.withColumn("_clock", clock_hour(F.unix_micros("tick_time"))).join(filled, "_clock", "left")
    begun = F.array_max(F.filter("_hours", lambda h: h["hour_utc"] <= F.col("tick_time")))
    found = joined.withColumn("_last", last).withColumn(
        "_h", F.when(F.col("tick_time") >= F.col("_last.hour_utc"), F.col("_last")).otherwise(begun))
    return found.withColumns({"hour_utc": F.col("_h.hour_utc"), "inertia_gws": F.coalesce("_h.dk2", F.lit(0.0))}).drop(
        "_clock", "_hours", "_last", "_h")


def actions_by_tick(actions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add batch_id: the earliest tick of the action's run at or after the action (null: pending)."""
    j = asof_join(actions, ticks.select("run_id", "tick_time", "batch_id"), by=["run_id"],
                  left_time="ts", right_time="tick_time", values={"batch_id": F.col("batch_id")},
                  direction="forward", result="_t")
    return j.withColumn("batch_id", F.col("_t.batch_id")).drop("_t")


def net_packets(assigned: DataFrame, ticks: DataFrame) -> DataFrame:
    """Discharges minus charges applied by each tick (0 for a tick without actions)."""
    n = assigned.where(F.col("batch_id").isNotNull()).groupBy("run_id", "batch_id").agg(
        F.sum(F.when(F.col("action_type") == "DISCHARGE", 1).when(F.col("action_type") == "CHARGE", -1)
              .otherwise(0)).alias("_n"))
    return ticks.join(n, ["run_id", "batch_id"], "left").withColumn(
        "net_packets", F.coalesce(F.col("_n"), F.lit(0)).cast("long")).drop("_n")


def packet_gws(runs: DataFrame) -> DataFrame:
    """Per run: packet energy in GW·s and nominal frequency (50 Hz if missing)."""
    return runs.select("run_id", (F.col("packet_power_w") * F.col("packet_time_s") / F.lit(JOULES_PER_GWS))
                       .alias("packet_gws"), F.coalesce("nominal_hz", F.lit(NOMINAL_HZ)).alias("f0"))


def crossing(prev: Column, cur: Column, f0: Column) -> Column:
    """prev > f0 >= cur or prev < f0 <= cur: crossing or reaching nominal; leaving it is not."""
    return ((prev > f0) & (f0 >= cur)) | ((prev < f0) & (f0 <= cur))


def nominal_crossings(readings: DataFrame, ticks: DataFrame, f0: DataFrame) -> DataFrame:
    """Flag ticks where some location's frequency crosses or reaches nominal since the previous tick.

    Each location's previous reading comes from ``lag`` over that location's
    ticks; it pairs only when it belongs to the run's previous tick.
    """
    w = Window.partitionBy("run_id", "location").orderBy("batch_id")
    r = readings.select("run_id", "batch_id", "location", F.col("frequency").alias("cur"),
                        F.lag("frequency").over(w).alias("prev"), F.lag("batch_id").over(w).alias("_pb"))
    pairs = r.where(F.col("_pb") == F.col("batch_id") - 1).join(f0, "run_id", "left")
    f = F.coalesce(F.col("f0"), F.lit(NOMINAL_HZ))
    flags = pairs.groupBy("run_id", "batch_id").agg(F.bool_or(crossing(F.col("prev"), F.col("cur"), f))
                                                   .alias("_c"))
    return ticks.join(flags, ["run_id", "batch_id"], "left").withColumn(
        "crossed", F.coalesce(F.col("_c"), F.lit(False))).drop("_c")


def open_loop_energy(ticks: DataFrame) -> DataFrame:
    """Carried energy if resets followed the recorded frequency.

    Needs run_id, batch_id, net_packets, packet_gws, crossed.  A new segment
    starts on the tick after each crossed tick; sums are in whole packets.
    """
    w = Window.partitionBy("run_id").orderBy("batch_id")
    t = ticks.withColumn("_seg", F.coalesce(F.sum(F.col("crossed").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    seg_w = Window.partitionBy("run_id", "_seg").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("_cum_n", F.sum("net_packets").over(seg_w))
    return t.withColumn("energy_gws", F.col("_cum_n") * F.col("packet_gws")).drop("_seg", "_cum_n")


LEDGER_SCHEMA = ("run_id long, batch_id long, tick_time timestamp, file_name string, position long, "
                 "location string, frequency double, adjusted_hz double, energy_gws double, "
                 "crossed boolean, carried_packets long")
LEDGER_COLUMNS = [c.split(" ")[0] for c in LEDGER_SCHEMA.split(", ")]


class RunLedger:
    """What one run carries from tick to tick: net packets, and the adjusted readings by location."""

    def __init__(self, packets: int = 0, adjusted: dict[str, float] | None = None):
        self.packets = packets
        self.adjusted = adjusted or {}

    def apply(self, locations: list[str], frequencies: list[float], net_packets: int, inertia_gws: float,
              packet_gws: float, f0: float) -> tuple[list[float], float, bool]:
        """Take in one tick; return its adjusted readings, its energy and whether nominal was crossed."""
        if inertia_gws < 0:
            raise ValueError(f"negative inertia: {inertia_gws} GW·s")
        if inertia_gws > 0:
            self.packets += int(net_packets)
        energy = packet_gws * self.packets
        shift = energy / (2 * math.pi * f0 * inertia_gws) if inertia_gws > 0 else 0.0
        adjusted = [f - shift for f in frequencies]
        before = [self.adjusted.get(place) for place in locations]
        crossed = any(b is not None and (b > f0 >= a or b < f0 <= a) for b, a in zip(before, adjusted))
        if crossed:
            self.packets = 0
        self.adjusted = dict(zip(locations, adjusted))
        return adjusted, energy, crossed


def _fold_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ledgers of the runs in a partition sorted by run, tick, location and position.

    Between frames only the current run's ledger and its unfinished tick are
    kept, so memory does not grow with the length of a run.
    """
    run, ledger = None, RunLedger()

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        nonlocal run, ledger
        results = []
        for (run_id, _), tick in groupby(rows.itertuples(index=False), key=attrgetter("run_id", "batch_id")):
            tick = list(tick)
            first = tick[0]
            if run_id != run:
                packets = 0 if pd.isna(first.start_packets) else int(first.start_packets)
                run, ledger = run_id, RunLedger(packets, dict(first.start_prev or {}))
            adjusted, energy, crossed = ledger.apply(
                [r.location for r in tick], [r.frequency for r in tick], first.net_packets, first.inertia_gws,
                first.packet_gws, first.f0)
            results += [(a, energy, crossed, ledger.packets) for a in adjusted]
        added = pd.DataFrame(results, columns=LEDGER_COLUMNS[-4:], index=rows.index)
        return pd.concat([rows[LEDGER_COLUMNS[:-4]], added], axis=1)

    unfinished = None
    for frame in frames:
        rows = frame if unfinished is None else pd.concat([unfinished, frame], ignore_index=True)
        if len(rows):
            last = (rows["run_id"] == rows["run_id"].iat[-1]) & (rows["batch_id"] == rows["batch_id"].iat[-1])
            unfinished = rows[last]
            if not last.all():
                yield fold(rows[~last])
    if unfinished is not None:
        yield fold(unfinished)


def grid_ledger(tick_rows: DataFrame, start_state: DataFrame | None = None) -> DataFrame:
    """Apply net packets through inertia to the recorded readings, per run, in tick order.

    ``tick_rows``: one row per reading with run_id, batch_id, tick_time,
    file_name, position, location, frequency, net_packets, inertia_gws,
    packet_gws and f0.  ``start_state`` (optional) continues an earlier batch:
    run_id, carried_packets and prev_adjusted (map location -> Hz).

    Each tick depends on the one before, so a run is folded in order; Spark
    sorts its readings, spilling where needed, and the fold streams over them.
    Runs fold in parallel.  Negative inertia fails the job with a clear error.
    """
    if start_state is not None:
        rows = tick_rows.join(start_state.select("run_id", F.col("carried_packets").alias("start_packets"),
                                                 F.col("prev_adjusted").alias("start_prev")), "run_id", "left")
    else:
        rows = tick_rows.withColumns({"start_packets": F.lit(None).cast("long"),
                                      "start_prev": F.lit(None).cast("map<string,double>")})
    return (rows.select(*LEDGER_COLUMNS[:-4], "net_packets", "inertia_gws", "packet_gws", "f0", "start_packets", "start_prev")
            .repartition("run_id").sortWithinPartitions("run_id", "batch_id", "location", "position")
            .mapInPandas(_fold_runs, LEDGER_SCHEMA))


def ledger_state(ledger: DataFrame) -> DataFrame:
    """The state a later batch continues from: per run, the last tick's carried
    packets and adjusted readings by location."""
    last = ledger.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    rows = ledger.join(last, ["run_id", "batch_id"])
    return rows.groupBy("run_id").agg(
        F.first("carried_packets").alias("carried_packets"),
        F.map_from_entries(F.collect_list(F.struct("location", "adjusted_hz"))).alias("prev_adjusted"))
