"""Text that is nearly right, made up for these tests: what goes on after JSON, white space, line ends."""

from pyspark.sql import functions as F

from fleetgrid.functions import wire
from fleetgrid.plans import fleet, runs
from tests.conftest import data_dir


def _kept(spark, values, condition):
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    return [r.value for r in rows.where(condition).collect()]


def test_only_one_whole_json_value_parses(spark):
    right = ['{"a": 1}', ' {"a": {"b": [1, 2]}} \n', "[]", "1", '"x"', "null"]
    wrong = ['{"a": 1} x', '{"a": 1} {"b": 2}', '{"a": 1}}', '{"a": 1}]', '{"a": 1}, {"b": 2}', '{"a": 1}, "b": 2', "", "{", '{} ] x', None]
    assert _kept(spark, right + wrong, wire.parse(F.col("value")).isNotNull()) == right
    assert _kept(spark, ['{"heartbeat":true}', '{"heartbeat":true} x'], wire.heartbeat(F.col("value"))) == ['{"heartbeat":true}']


def test_an_instant_ends_with_its_z(spark):
    values = ["2026-05-04T00:00:00Z", "2026-05-04T00:00:00.123Z", "2026-05-04T00:00:00Z\n", "2026-05-04T00:00:00", "2026-13-04T00:00:00Z"]
    assert _kept(spark, values, wire.iso_instant(F.col("value")).isNotNull()) == values[:2]


def test_white_space_around_exported_fields_is_ignored(spark):
    fields = ["1", "2", "3", "50.0", "50.0", "0.1", "50.2", "49.8", "10", "20"]
    lines = [", ".join(fields), ",\t".join(fields) + "\r", "\t", "", ", ".join(fields[:9])]
    rows = spark.createDataFrame([("simulations1.csv", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    assert [r.line_no for r in runs.parse_run_results(rows).collect()] == [0, 1]


def test_traces_with_any_line_end_give_samples(spark):
    lines = ["head", "head", "head", "2026-05-04T00:00:00Z     50.01", "2026-05-04T00:00:10Z\t49.99\r", "\t2026-05-04T00:00:20.5Z 50\n",
             "2026-05-04T00:00:30Z    "]
    rows = spark.createDataFrame([("simulations1_frequency_2_3.csv", i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")
    assert [r.frequency for r in runs.parse_traces(rows).orderBy("line_no").collect()] == [50.01, 49.99, 50.0]


def test_every_registered_battery_has_a_final_charge(spark, tmp_path):
    paths = fleet.battery_fleet_outputs(spark, data_dir("sf0.001"), str(tmp_path))
    written = {r.battery_id: r.soc for r in spark.read.parquet(paths["final_soc"]).collect()}
    registered = {r.battery_id: r.initial_soc for r in
                  spark.read.parquet(f"{data_dir('sf0.001')}/battery_fleet.parquet").collect()}
    acted = {r.battery_id for r in spark.read.parquet(paths["actions"]).select(
        F.get_json_object("value", "$.batteryId").alias("battery_id")).collect()}
    assert written.keys() == registered.keys()
    assert all(written[b] == soc for b, soc in registered.items() if b not in acted)
