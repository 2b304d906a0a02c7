"""Run results: the 14-column run report from raw logs, and parsers for exported runs.

Exported result files are headerless CSV with a comma and a space between
fields; a row ends after field 10, 13 or 14.  Exported traces are aligned
text: three header lines, then a time and a frequency separated by padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.functions.wire import ISO_INSTANT_RE
from fleetgrid.operators import coordination
from fleetgrid.plans import common
from fleetgrid.sources import tables

RESULT_COLUMNS = [
    ("time_ns", "bigint"), ("pods", "int"), ("batteries_per_pod", "int"),
    ("avg_frequency", "double"), ("median_frequency", "double"), ("stddev_frequency", "double"),
    ("max_frequency", "double"), ("min_frequency", "double"),
    ("charge_sum", "bigint"), ("discharge_sum", "bigint"),
    ("min_latency_ms", "bigint"), ("max_latency_ms", "bigint"), ("mean_latency_ms", "double"),
    ("request_interval_s", "double"),
]

_INT_RE = r"^[+-]?[0-9]+$"
_NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TRACE_NAME_RE = r"^simulations([0-9]+)_frequency_([0-9]+)_([0-9]+)\.csv$"

# Scaling curves drawn from the run results, in chart order.
SCALING_METRICS = ["avg_frequency", "median_frequency", "stddev_frequency", "max_frequency",
                   "min_frequency", "charge_sum", "discharge_sum", "mean_latency_ms", "max_latency_ms"]

TRACE_SALTS = 16


def _stripped(text: Column | str) -> Column:
    """Text without white space of any kind at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def _typed_field(text: Column, sql_type: str) -> Column:
    pattern = _INT_RE if sql_type in ("bigint", "int") else _NUM_RE
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def parse_run_results(lines: DataFrame) -> DataFrame:
    """Typed run-result rows; blank, short, long or malformed lines give no row."""
    fields = F.transform(F.split(F.col("line"), ","), _stripped)
    df = lines.select("file_name", "line_no", "line", fields.alias("_f"))
    df = df.where(_stripped("line") != "").withColumn("_n", F.size("_f")).where(F.col("_n").isin(10, 13, 14))
    typed = []
    ok = F.lit(True)
    for i, (name, t) in enumerate(RESULT_COLUMNS):
        raw = F.try_element_at("_f", F.lit(i + 1))
        val = _typed_field(raw, t)
        typed.append(val.alias(name))
        ok = ok & (raw.isNull() | val.isNotNull())
    return df.select("file_name", "line_no", *typed, ok.alias("_ok")).where("_ok").drop("_ok")


def parse_traces(lines: DataFrame) -> DataFrame:
    """Samples of exported frequency traces with experiment and fleet shape from the file name."""
    tokens = F.split(_stripped("line"), r"\s+")
    df = lines.where(F.col("line_no") > 3).select(
        "file_name", "line_no", tokens.alias("_t"),
        F.regexp_extract("file_name", TRACE_NAME_RE, 1).alias("_e"),
        F.regexp_extract("file_name", TRACE_NAME_RE, 2).alias("_p"),
        F.regexp_extract("file_name", TRACE_NAME_RE, 3).alias("_b"))
    t0, t1 = F.col("_t")[0], F.col("_t")[1]
    time = F.when(t0.rlike(ISO_INSTANT_RE), t0.try_cast("timestamp"))
    freq = F.when(t1.rlike(_NUM_RE), t1.try_cast("double"))
    return (df.where(F.col("file_name").rlike(TRACE_NAME_RE) & (F.size("_t") == 2))
            .select("file_name", "line_no", F.col("_e").try_cast("bigint").alias("experiment"),
                    F.col("_p").try_cast("int").alias("pods"), F.col("_b").try_cast("int").alias("batteries_per_pod"),
                    time.alias("time"), freq.alias("frequency"))
            .where(F.col("time").isNotNull() & F.col("frequency").isNotNull()
                   & F.col("experiment").isNotNull() & F.col("pods").isNotNull()
                   & F.col("batteries_per_pod").isNotNull()))


def with_elapsed(samples: DataFrame) -> DataFrame:
    """Add elapsed_s: seconds since the earliest sample of the same file (microsecond precision)."""
    first = samples.groupBy("file_name").agg(F.min("time").alias("_t0"))
    return samples.join(first, "file_name").withColumn(
        "elapsed_s", (F.unix_micros("time") - F.unix_micros("_t0")) / F.lit(1e6)).drop("_t0")


def slice_positions(samples: DataFrame, start: int, stop: int) -> DataFrame:
    """Keep zero-based positions start <= pos < stop per file, ordered by time then line.

    Ranking runs in two steps: each salted share of a file keeps its first
    ``stop`` rows, then the survivors are ranked per file.
    """
    order = [F.col("time").asc(), F.col("line_no").asc()]
    salted = samples.withColumn("_s", F.pmod(F.xxhash64("line_no"), F.lit(TRACE_SALTS)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("file_name", "_s").orderBy(*order)))
    cand = local.where(F.col("_r") <= stop)
    ranked = cand.withColumn("pos", F.row_number().over(Window.partitionBy("file_name").orderBy(*order)) - 1)
    return ranked.where((F.col("pos") >= start) & (F.col("pos") < stop)).drop("_s", "_r")


def _traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_traces(tables.read_lines(spark, data_dir, "trace_exports"))


def run_results_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported run-result lines typed by position, short rows padded with nulls."""
    return parse_run_results(tables.read_lines(spark, data_dir, "run_exports"))


def control_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the frequency statistics of each archived run differ from its file's control run without batteries.

    The control is the file's first run of fleet size 0; without one, all differences are null.
    """
    stats = {f"{name}_change": f"{name}_frequency" for name in ("avg", "median", "stddev", "max", "min")}
    rows = run_results_scan(spark, data_dir).withColumn("fleet_size", F.col("pods").cast("bigint") * F.col("batteries_per_pod"))
    control = rows.where("fleet_size = 0").groupBy("file_name").agg(
        F.min(F.struct("line_no", *stats.values())).alias("control"))
    return rows.where("fleet_size > 0").join(control, "file_name", "left").select(
        "file_name", "line_no", "fleet_size", F.col("control.line_no").alias("control_line_no"),
        *((F.col(value) - F.col(f"control.{value}")).alias(name) for name, value in stats.items()))


def frequency_trace_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported trace samples with experiment and fleet shape from the file name."""
    return _traces(spark, data_dir)


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace samples on a per-file elapsed-time axis."""
    return with_elapsed(_traces(spark, data_dir)).select("file_name", "line_no", "time", "elapsed_s", "frequency")


def trace_slice(spark: SparkSession, data_dir: str, start: int = 150, stop: int = 200) -> DataFrame:
    """Samples start..stop-1 (zero-based, time order) of each trace."""
    s = slice_positions(_traces(spark, data_dir), start, stop)
    return s.select("file_name", F.col("pos").cast("int").alias("pos"), "line_no", "time", "frequency")


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All traces stacked on one elapsed-time axis, labelled by fleet size."""
    e = with_elapsed(_traces(spark, data_dir))
    return e.select("file_name", "line_no", "experiment",
                    (F.col("pods").cast("long") * F.col("batteries_per_pod")).alias("fleet_size"),
                    "elapsed_s", "frequency")


def notebook_trace_job(spark: SparkSession, data_dir: str, start: int = 150, stop: int = 200) -> DataFrame:
    """Samples 150..199 of each trace on the elapsed axis of its whole trace, labelled by fleet shape."""
    e = with_elapsed(_traces(spark, data_dir))
    s = slice_positions(e, start, stop)
    return s.select("file_name", "line_no",
                    (F.col("pods").cast("long") * F.col("batteries_per_pod")).alias("fleet_size"),
                    F.concat(F.col("pods").cast("string"), F.lit("x"),
                             F.col("batteries_per_pod").cast("string")).alias("label"),
                    "elapsed_s", "frequency")


def notebook_scaling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run results reshaped into long-form scaling curves by fleet size (and by request interval)."""
    r = run_results_scan(spark, data_dir)
    x = (F.col("pods").cast("double") * F.col("batteries_per_pod")).alias("x")
    metrics = []
    for m in SCALING_METRICS:
        v = F.col(m).cast("double")
        if m == "min_frequency":
            v = F.bround(v, 6)
        metrics.append(F.struct(F.lit(m).alias("metric"), x, v.alias("value")))
    metrics.append(F.struct(F.lit("max_frequency_by_interval").alias("metric"),
                            F.col("request_interval_s").alias("x"),
                            F.when(F.col("request_interval_s").isNotNull(),
                                   F.col("max_frequency")).alias("value")))
    long = r.select("file_name", "line_no", F.explode(F.array(*metrics)).alias("m"))
    return long.select("file_name", "line_no", "m.metric", "m.x", "m.value").where(
        F.col("value").isNotNull() & F.col("x").isNotNull())


def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result row per run from raw logs: frequency statistics, action totals, latency, config."""
    from fleetgrid.operators import fleet
    from fleetgrid.operators.stats import exact_median
    runs = tables.read_runs(spark, data_dir)
    f = coordination.non_empty(common.sysfreq(spark, data_dir))
    fstats = f.groupBy("run_id").agg(
        F.avg("frequency").alias("avg_frequency"), F.stddev_samp("frequency").alias("stddev_frequency"),
        F.max("frequency").alias("max_frequency"), F.min("frequency").alias("min_frequency"))
    fmed = exact_median(f, ["run_id"], "frequency", "median_frequency", bucket_width=0.001)
    acts = common.actions(spark, data_dir).groupBy("run_id").agg(
        F.count_if(F.col("action_type") == "CHARGE").alias("charge_sum"),
        F.count_if(F.col("action_type") == "DISCHARGE").alias("discharge_sum"))
    lat = fleet.request_latency(common.requests(spark, data_dir), common.responses(spark, data_dir))
    lstats = lat.groupBy("run_id").agg(
        F.min("latency_ms").alias("min_latency_ms"), F.max("latency_ms").alias("max_latency_ms"),
        F.avg("latency_ms").alias("mean_latency_ms"))
    out = runs.join(fstats, "run_id", "left").join(fmed, "run_id", "left").join(acts, "run_id", "left") \
        .join(lstats, "run_id", "left")
    return out.select(
        "run_id", (F.unix_micros("started_at") * F.lit(1000)).alias("time_ns"), "pods", "batteries_per_pod",
        "avg_frequency", "median_frequency", "stddev_frequency", "max_frequency", "min_frequency",
        F.coalesce("charge_sum", F.lit(0)).cast("long").alias("charge_sum"),
        F.coalesce("discharge_sum", F.lit(0)).cast("long").alias("discharge_sum"),
        F.coalesce("min_latency_ms", F.lit(0)).cast("long").alias("min_latency_ms"),
        F.coalesce("max_latency_ms", F.lit(0)).cast("long").alias("max_latency_ms"),
        F.coalesce("mean_latency_ms", F.lit(0.0)).alias("mean_latency_ms"), "request_interval_s")


def write_run_report_csv(report: DataFrame, path: str) -> None:
    """Write the report as headerless lines of fields joined by a comma and a space,
    in column order (run_id excluded), the layout the result readers parse."""
    cols = [c for c, _ in RESULT_COLUMNS]
    line = F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    report.orderBy("time_ns").select(line.alias("value")).write.mode("overwrite").text(path)


# Reference SQL (DuckDB) for the export parsers, over the raw line tables.
_NUM_SQL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT_SQL = r"^[+-]?[0-9]+$"


def _field_sql(i: int, name: str, sql_type: str) -> str:
    pattern = _INT_SQL if sql_type in ("bigint", "int") else _NUM_SQL
    duck = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}[sql_type]
    f = f"trim(f[{i + 1}])"
    return (f"CASE WHEN regexp_full_match({f}, '{pattern}') THEN TRY_CAST({f} AS {duck}) END AS {name}, "
            f"(len(f) < {i + 1} OR (regexp_full_match({f}, '{pattern}') "
            f"AND TRY_CAST({f} AS {duck}) IS NOT NULL)) AS ok_{name}")


RUN_RESULTS_SCAN_SQL = ("WITH s AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM run_exports "
                        "WHERE trim(line) <> ''), t AS (SELECT file_name, line_no, "
                        + ", ".join(_field_sql(i, n, ty) for i, (n, ty) in enumerate(RESULT_COLUMNS))
                        + " FROM s WHERE len(f) IN (10, 13, 14))\nSELECT file_name, line_no, "
                        + ", ".join(n for n, _ in RESULT_COLUMNS) + " FROM t WHERE "
                        + " AND ".join(f"ok_{n}" for n, _ in RESULT_COLUMNS))

CONTROL_RUN_COMPARISON_SQL = f"""WITH r AS ({RUN_RESULTS_SCAN_SQL}), f AS (
  SELECT *, pods::BIGINT * batteries_per_pod AS fleet_size FROM r
), c AS (SELECT * FROM f WHERE fleet_size = 0 QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1)
SELECT f.file_name, f.line_no, f.fleet_size, c.line_no AS control_line_no,
       f.avg_frequency - c.avg_frequency AS avg_change, f.median_frequency - c.median_frequency AS median_change,
       f.stddev_frequency - c.stddev_frequency AS stddev_change, f.max_frequency - c.max_frequency AS max_change,
       f.min_frequency - c.min_frequency AS min_change
FROM f LEFT JOIN c USING (file_name) WHERE f.fleet_size > 0"""

TRACE_SAMPLES_SQL = r"""WITH tok AS (
  SELECT file_name, line_no, regexp_split_to_array(trim(line), '\s+') AS t,
         regexp_extract(file_name, '^simulations([0-9]+)_frequency_([0-9]+)_([0-9]+)\.csv$', ['e', 'p', 'b']) AS m
  FROM trace_exports
  WHERE line_no > 3 AND regexp_full_match(file_name, '^simulations([0-9]+)_frequency_([0-9]+)_([0-9]+)\.csv$')
), samples AS (
  SELECT file_name, line_no, CAST(m.e AS BIGINT) AS experiment, CAST(m.p AS INTEGER) AS pods,
         CAST(m.b AS INTEGER) AS batteries_per_pod,
         CASE WHEN regexp_full_match(t[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
              THEN TRY_CAST(t[1] AS TIMESTAMPTZ) END AS time,
         CASE WHEN regexp_full_match(t[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(t[2] AS DOUBLE) END AS frequency
  FROM tok WHERE len(t) = 2
), kept AS (SELECT * FROM samples WHERE time IS NOT NULL AND frequency IS NOT NULL),
el AS (
  SELECT *, (epoch_us(time) - min(epoch_us(time)) OVER (PARTITION BY file_name)) / 1e6 AS elapsed_s FROM kept
)"""

FREQUENCY_TRACE_SCAN_SQL = TRACE_SAMPLES_SQL + """
SELECT file_name, line_no, experiment, pods, batteries_per_pod, time, frequency FROM kept"""

ELAPSED_SECONDS_SQL = TRACE_SAMPLES_SQL + """
SELECT file_name, line_no, time, elapsed_s, frequency FROM el"""

TRACE_SLICE_SQL = TRACE_SAMPLES_SQL + """,
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY time, line_no) - 1 AS INTEGER) AS pos
           FROM kept)
SELECT file_name, pos, line_no, time, frequency FROM ranked WHERE pos >= 150 AND pos < 200"""

COMPARE_RUNS_SQL = TRACE_SAMPLES_SQL + """
SELECT file_name, line_no, experiment, pods::BIGINT * batteries_per_pod AS fleet_size, elapsed_s, frequency FROM el"""
