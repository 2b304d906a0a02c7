"""Raw files, written out here, and broker records."""

import datetime
import json

from pyspark.sql import functions as F

from fleetgrid.plans import raw_files
from fleetgrid.sources import broker, files


def test_lines_count_over_all_splits(spark, tmp_path):
    lines = [f"line {n} " + "x" * (n % 50) if n % 7 else "" for n in range(5000)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    sizes = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        got = files.read_lines(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() > 1
        rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in got.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows == [(name, n + 1, line) for name in ("a.csv", "b.csv") for n, line in enumerate(lines)]


def test_files_become_typed_tables_and_the_rest_is_set_aside(spark, tmp_path):
    for kind in ("readings", "inertia", "results", "trace"):
        (tmp_path / kind).mkdir()
    reading = {"timestamp": "2026-05-04T00:00:10.5Z", "location": "Åby {Nord}", "frequency": 50.01}
    (tmp_path / "readings/one.json").write_text(json.dumps(
        [reading, reading | {"frequency": None}, reading | {"timestamp": "noon"}, reading], indent=2))
    (tmp_path / "readings/cut.json").write_text('[{"timestamp": "2026')
    (tmp_path / "inertia/inertia.json").write_text(json.dumps(
        [{"HourUTC": "2026-05-04T01:00:00", "InertiaDK2GWs": 4.5}, {"HourUTC": "soon"}]))
    result = "1685309067743024000, 0, 0, 50.1, 50.2, 0.2, 50.4, 49.7, 0, 0"
    (tmp_path / "results/simulations1.csv").write_text(f"{result}\n\n{result}, 1\n")
    (tmp_path / "trace/simulations5_frequency_10_20.csv").write_text(
        "name: frequency\ntime frequency\n---- ----\n2026-05-04T00:00:10Z     50.1\n2026-05-04T00:00:20Z     \n")
    paths = {kind: str(tmp_path / kind) for kind in ("readings", "inertia", "results", "trace")}
    at = lambda *parts: datetime.datetime(2026, 5, 4, *parts)
    report = {(r["kind"], r["file_name"]): tuple(r)[2:] for r in raw_files.file_report(spark, paths).select(
        "kind", "file_name", "records", "typed", F.col("first_time").cast("string"), F.col("last_time").cast("string")).collect()}
    half, ten, one = (str(t)[:21] for t in (at(0, 0, 10, 500000), at(0, 0, 10), at(1, 0)))
    assert report == {
        ("readings", "one.json"): (4, 2, half, half), ("readings", "cut.json"): (1, 0, None, None),
        ("inertia", "inertia.json"): (2, 1, one, one),
        ("results", "simulations1.csv"): (3, 1, "2023-05-28 21:24:27.743024", "2023-05-28 21:24:27.743024"),
        ("trace", "simulations5_frequency_10_20.csv"): (5, 1, ten, ten)}

    out = str(tmp_path / "tables")
    raw_files.load_files(spark, paths, out)
    kept = spark.read.parquet(f"{out}/readings")
    assert sorted((r["position"], r["location"]) for r in kept.collect()) == [(0, "Åby {Nord}"), (3, "Åby {Nord}")]
    aside = spark.read.parquet(f"{out}/readings_set_aside").collect()
    assert sorted((r["file_name"], r["position"]) for r in aside) == [("cut.json", 0), ("one.json", 1), ("one.json", 2)]
    assert spark.read.parquet(f"{out}/results_set_aside").count() == 2


def test_broker_records_become_messages(spark):
    records = spark.createDataFrame(
        [(None, bytearray('{"id": "ø"}'.encode()), "requests", 2, 17, datetime.datetime(2026, 5, 4), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = broker.as_messages(records, 5)
    assert got.columns == ["msg_seq", "topic_partition", "run_id", "ts", "value"]
    assert tuple(got.first()) == (17, 2, 5, datetime.datetime(2026, 5, 4), '{"id": "ø"}')
    assert broker.topic_options("one:9092,two:9092", "requests", "latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "requests", "startingOffsets": "latest"}
