"""Grid side: worked ledger, crossings, tick assignment, and brute-force checks at sf0.01."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgrid.operators import grid
from fleetgrid.plans import grid as grid_jobs
from tests.conftest import data_dir

LEDGER_COLS = ("run_id long, batch_id long, tick_time timestamp, file_name string, position long, "
               "location string, frequency double, net_packets long, inertia_gws double, "
               "packet_gws double, f0 double")


def _ticks(spark, rows):
    base = pd.Timestamp("2026-05-04 00:00:00")
    data = [(1, b, (base + pd.Timedelta(seconds=10 * b)).to_pydatetime(), "f.json", b, "L0", f, n, h, p, 50.0)
            for b, f, n, h, p in rows]
    return spark.createDataFrame(data, LEDGER_COLS)


def test_worked_ledger(spark):
    # One location, 0.0012 GW·s packets; resets follow the adjusted frequency.
    rows = [(0, 50.002, 1000, 5.0, 0.0012), (1, 50.001, 1000, 5.0, 0.0012), (2, 50.001, 0, 5.0, 0.0012),
            (3, 50.001, -500, 5.0, 0.0012), (4, 50.003, 9000, 0.0, 0.0012), (5, 50.003, 0, 5.0, 0.0012)]
    out = grid.grid_ledger(_ticks(spark, rows)).orderBy("batch_id").collect()
    expected = [(1.2, 50.001236056, False), (2.4, 49.999472113, True), (0.0, 50.001, True),
                (-0.6, 50.001381972, False), (-0.6, 50.003, False), (-0.6, 50.003381972, False)]
    for r, (e, adj, crossed) in zip(out, expected):
        assert math.isclose(r["energy_gws"], e, abs_tol=1e-12)
        assert math.isclose(r["adjusted_hz"], adj, abs_tol=1e-9)
        assert r["crossed"] is crossed


def test_negative_inertia_fails(spark):
    rows = [(0, 50.0, 1, -1.0, 0.0012)]
    with pytest.raises(Exception, match="negative inertia"):
        grid.grid_ledger(_ticks(spark, rows)).collect()


def test_ledger_continues_from_state(spark):
    rows = [(0, 50.002, 1000, 5.0, 0.0012), (1, 50.001, 1000, 5.0, 0.0012), (2, 50.001, 0, 5.0, 0.0012),
            (3, 50.001, -500, 5.0, 0.0012), (4, 50.003, 9000, 0.0, 0.0012), (5, 50.003, 0, 5.0, 0.0012)]
    whole = grid.grid_ledger(_ticks(spark, rows)).orderBy("batch_id").collect()
    first = grid.grid_ledger(_ticks(spark, rows[:3]))
    state = grid.ledger_state(first)
    rest = grid.grid_ledger(_ticks(spark, rows[3:]), state).orderBy("batch_id").collect()
    for a, b in zip(whole[3:], rest):
        assert math.isclose(a["adjusted_hz"], b["adjusted_hz"], abs_tol=1e-12)
        assert a["crossed"] == b["crossed"]


def test_crossing_rule(spark):
    df = spark.createDataFrame([(50.1, 50.0), (49.9, 50.0), (50.0, 49.9), (50.1, 50.2)], "prev double, cur double")
    got = [r[0] for r in df.select(grid.crossing(F.col("prev"), F.col("cur"), F.lit(50.0))).collect()]
    assert got == [True, True, False, False]


def test_actions_by_tick_forward(spark):
    ticks = spark.createDataFrame([(1, 1, "2026-05-04 00:00:10"), (1, 2, "2026-05-04 00:00:20")],
                                  "run_id long, batch_id long, t string").withColumn("tick_time", F.to_timestamp("t"))
    acts = spark.createDataFrame([(1, 1, "2026-05-04 00:00:10"), (2, 1, "2026-05-04 00:00:10.001"),
                                  (3, 1, "2026-05-04 00:00:21")], "msg_seq long, run_id long, t string") \
        .withColumn("ts", F.to_timestamp("t"))
    got = {r["msg_seq"]: r["batch_id"] for r in grid.actions_by_tick(acts, ticks).collect()}
    assert got == {1: 1, 2: 2, 3: None}


def _brute_ticks(pmu: pd.DataFrame) -> pd.DataFrame:
    p = pmu.copy()
    p["t"] = pd.to_datetime(p["timestamp"].where(p["timestamp"].str.fullmatch(
        r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z")), errors="coerce", utc=True)
    p = p[p["t"].notna() & p["frequency"].notna()]
    return p


def test_crossings_and_open_loop_match_brute_force(spark):
    d = data_dir("sf0.01")
    crossings = grid_jobs.nominal_crossings(spark, d).toPandas()
    open_loop = grid_jobs.open_loop_energy(spark, d).toPandas()
    pmu = _brute_ticks(pd.read_parquet(f"{d}/pmu_history.parquet"))
    runs = pd.read_parquet(f"{d}/grid_runs.parquet").set_index("run_id")
    for run_id, g in pmu.groupby("run_id"):
        f0 = float(runs["nominal_hz"].get(run_id, 50.0))
        times = sorted(g["t"].unique())
        prev = None
        flags = []
        for t in times:
            cur = dict(zip(g[g["t"] == t]["location"], g[g["t"] == t]["frequency"]))
            c = False
            if prev is not None:
                for loc, v in cur.items():
                    if loc in prev and ((prev[loc] > f0 >= v) or (prev[loc] < f0 <= v)):
                        c = True
            flags.append(c)
            prev = cur
        got = crossings[crossings["run_id"] == run_id].sort_values("batch_id")["crossed"].tolist()
        assert got == flags
        ol = open_loop[open_loop["run_id"] == run_id].sort_values("batch_id")
        carried, energies = 0.0, []
        for net, crossed in zip(ol["net_gws"], ol["crossed"]):
            carried += net
            energies.append(carried)
            if crossed:
                carried = 0.0
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(ol["energy_gws"], energies))


def test_ledger_does_not_depend_on_how_rows_reach_the_fold(spark):
    ticks = spark.range(400).select(
        (F.col("id") % 2).alias("run_id"), (F.col("id") / 4).cast("long").alias("batch_id"),
        F.timestamp_seconds(F.col("id")).alias("tick_time"), F.lit("f.json").alias("file_name"), F.col("id").alias("position"),
        F.concat(F.lit("L"), (F.col("id") % 4).cast("string")).alias("location"),
        (50 + F.sin("id") / 100).alias("frequency"), (F.col("id") / 4).cast("long").alias("net_packets"),
        F.lit(5.0).alias("inertia_gws"), F.lit(0.0012).alias("packet_gws"), F.lit(50.0).alias("f0"))
    whole = grid.grid_ledger(ticks).orderBy("position").collect()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "3")  # ticks then begin in one frame and end in another
        assert grid.grid_ledger(ticks).orderBy("position").collect() == whole
    finally:
        spark.conf.set(setting, before)
    assert len(whole) == 400 and any(r["crossed"] for r in whole)


def test_inertia_in_force(spark):
    hours = spark.createDataFrame(
        [("2026-05-04T01:00:00", 4.0), ("2026-05-04T01:00:00", 4.0), ("2026-05-04T02:30:00", 5.0), ("2026-05-04T02:45:00", None),
         ("2026-05-04T05:00:00", 0.0), ("soon", 9.0)], "HourUTC string, InertiaDK2GWs double")
    expected = {"00:59:59": (None, 0.0), "01:00:00": ("01:00", 4.0), "02:29:59": ("01:00", 4.0), "02:30:00": ("02:30", 5.0),
                "04:59:59": ("02:30", 5.0), "05:00:00": ("05:00", 0.0), "23:00:00": ("05:00", 0.0)}
    ticks = spark.createDataFrame([(t,) for t in expected], "at string").withColumn(
        "tick_time", F.to_timestamp(F.concat(F.lit("2026-05-04 "), "at")))
    found = grid.inertia_asof(ticks, grid.inertia_hours(hours)).select("at", F.date_format("hour_utc", "HH:mm"), "inertia_gws")
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected
    nothing = grid.inertia_asof(ticks, grid.inertia_hours(hours).limit(0))
    assert [r["inertia_gws"] for r in nothing.collect()] == [0.0] * len(expected)
