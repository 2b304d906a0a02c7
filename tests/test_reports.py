"""Fleet load and battery effect: loops over small and given tables."""

import json
import math
from collections import Counter, defaultdict

from fleetgrid.plans import common, fleet, grid
from tests.conftest import data_dir


def test_power_profile_equals_a_loop(spark):
    d = data_dir("sf0.001")
    runs = common.runs(spark, d).toPandas().set_index("run_id")
    energy, edges = defaultdict(float), defaultdict(Counter)
    for r in common.actions(spark, d).toPandas().itertuples():
        end = int(round(r.ts.timestamp() * 1e6))
        at = end - round(runs["packet_time_s"][r.run_id] * 1e6)
        while at < end:
            minute = at // 60_000_000
            stop = min(end, (minute + 1) * 60_000_000)
            key = (r.run_id, minute, r.action_type)
            energy[key] += runs["packet_power_w"][r.run_id] / 1e6 * (stop - at) / 6e7
            edges[key][at] += 1
            edges[key][stop] -= 1
            at = stop
    peak = {}
    for key, changes in edges.items():
        running = 0
        for at in sorted(changes):
            running += changes[at]
            peak[key] = max(peak.get(key, 0), running)
    found = fleet.fleet_power_profile(spark, d).toPandas()
    assert len(found) == len({k[:2] for k in energy})
    for r in found.itertuples():
        minute = int(r.minute.timestamp()) // 60
        for kind, mw, most in (("CHARGE", r.charge_mw, r.peak_charging), ("DISCHARGE", r.discharge_mw, r.peak_discharging)):
            assert math.isclose(mw, energy.get((r.run_id, minute, kind), 0.0), abs_tol=1e-9)
            assert most == peak.get((r.run_id, minute, kind), 0)


def test_effect_and_messages_follow_the_ledger(spark, tmp_path):
    d = data_dir("sf0.001")
    ledger = grid.grid_operator_job(spark, d).toPandas()
    ticks = ledger.groupby(["run_id", "tick_time"]).agg(
        recorded=("frequency", "mean"), adjusted=("adjusted_hz", "mean"), crossed=("crossed", "max"), n=("location", "size"))
    effect = grid.battery_effect_job(spark, d).toPandas().set_index("run_id")
    assert len(effect) == common.runs(spark, d).count()
    for run, mine in ticks.groupby("run_id"):
        got = effect.loc[run]
        assert (got["ticks"], got["resets"]) == (len(mine), mine["crossed"].sum())
        for value, expected in ((got["recorded_dev_hz"], (mine["recorded"] - 50).abs().mean()),
                                (got["adjusted_stddev_hz"], mine["adjusted"].std()),
                                (got["max_shift_hz"], (mine["adjusted"] - mine["recorded"]).abs().max())):
            assert math.isclose(value, expected, abs_tol=1e-9)

    sent = grid.frequency_publication_job(spark, d)
    assert {r["location"] for m in sent.collect() for r in json.loads(m["value"])} == set(ledger["location"])
    # Sent messages are what the coordinator decodes: the same frequency at the same time.
    sent.selectExpr("row_number() over (order by run_id, ts) as msg_seq", "0 as topic_partition", "run_id", "ts", "value").selectExpr(
        "cast(msg_seq as bigint) msg_seq", "topic_partition", "run_id", "ts", "value").write.parquet(f"{tmp_path}/freq_msgs.parquet")
    decoded = common.sysfreq(spark, str(tmp_path)).toPandas().set_index(["run_id", "sys_ts"])["frequency"]
    assert len(decoded) == len(ticks)
    assert (decoded.sort_index().to_numpy() - ticks["adjusted"].sort_index().to_numpy()).max() < 1e-9
