"""Decode, validate, deduplicate and encode the four message topics.

Every topic row is ``(msg_seq, topic_partition, run_id, ts, value)`` where
``value`` is JSON text.  :func:`classify` parses each value once and adds

* ``is_heartbeat`` - a keep-alive object with a truthy ``heartbeat`` key,
* ``reason``       - the first failed check (null for a valid message),
* typed fields     - the decoded content of a valid message.

The decoders then keep valid messages and collapse redelivered copies with a
grouped ``min`` over ``(ts, msg_seq)``, which Spark aggregates partially on the
map side before shuffling, so a burst of copies never reaches a single task
as raw rows.

Rejection reasons, in the order they are checked:
``not_json`` (null or unparseable text), ``wrong_shape`` (JSON, but not an
object - for readings not an array of objects), ``unknown_key``,
``missing_field`` and ``bad_value`` (wrong JSON type, empty id, unknown enum
name in any letter case, unparseable timestamp, null frequency).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.config import REQUEST_TYPES, RESPONSE_TYPES
from fleetgrid.functions import wire

MESSAGE_COLUMNS = ["msg_seq", "topic_partition", "run_id", "ts", "value"]

READING_FIELDS = ["timestamp", "location", "voltage", "current", "frequency",
                  "consumption", "production"]
_READING_NUMBERS = ["voltage", "current", "consumption", "production"]

READING_TYPE = ("struct<timestamp:timestamp,location:string,voltage:double,current:double,"
                "frequency:double,consumption:double,production:double>")


def _field(obj: Column, key: str) -> Column:
    return F.try_element_at(obj, F.lit(key))


def _enum(v: Column, names) -> Column:
    return wire.is_string(v) & wire.string_value(v).isin(*names)


# Canonical compact layouts of the three small message kinds, as producers
# write them.  A message matching one of these anchored patterns is valid by
# construction (exact keys in order, non-empty strings without escapes or
# control characters, a known enum name), so it is typed with regexp_extract
# and never parsed; every other message takes the full JSON checks.
_TEXT = r'[^"\\\x00-\x1f]'
REQUEST_FAST_RE = (r'^\{"id":"(' + _TEXT + r'+)","batteryId":"(' + _TEXT + r'+)",'
                   r'"requestType":"(CHARGE|DISCHARGE)"\}\z')
RESPONSE_FAST_RE = (r'^\{"id":"(' + _TEXT + r'+)","batteryId":"(' + _TEXT + r'+)",'
                    r'"responseType":"(GRANTED|DENIED)","originalRequestType":"(CHARGE|DISCHARGE)"\}\z')
ACTION_FAST_RE = (r'^\{"id":"(' + _TEXT + r'*)","batteryId":"(' + _TEXT + r'+)",'
                  r'"actionType":"(CHARGE|DISCHARGE)"\}\z')

# Joins the captured fields of a canonical message; excluded from field text.
_SEP = "\u0001"


def _base(msgs: DataFrame, fast_re: str | None = None, groups: int = 0) -> DataFrame:
    """Flag canonical messages, then parse only the others, once.

    A canonical message is matched once: ``regexp_replace`` rewrites it to its
    captured fields joined by U+0001 (a character the fields cannot hold), so a
    changed value marks a match and a split yields the fields as ``_parts``.
    Later projections reference the parsed columns instead of repeating the
    parse; the canonical check keeps the common case off the JSON parser.
    """
    cols = [c for c in MESSAGE_COLUMNS if c in msgs.columns]
    extra = [c for c in msgs.columns if c not in MESSAGE_COLUMNS]
    if fast_re:
        joined = F.regexp_replace(F.col("value"), fast_re, _SEP.join(f"${i + 1}" for i in range(groups)))
        parsed = msgs.select(*cols, *extra, joined.alias("_joined"))
        fast = F.coalesce(F.col("_joined") != F.col("value"), F.lit(False))
        parsed = parsed.select(*cols, *extra, fast.alias("_fast"),
                               F.when(fast, F.split(F.col("_joined"), _SEP)).alias("_parts"))
    else:
        parsed = msgs.select(*cols, *extra, F.lit(False).alias("_fast"),
                             F.lit(None).cast("array<string>").alias("_parts"))
    parsed = parsed.withColumn("_v", F.when(~F.col("_fast"), wire.parse(F.col("value"))))
    return parsed.withColumn("_obj", wire.as_object(F.col("_v")))


def _with_heartbeat(df: DataFrame) -> DataFrame:
    hb = F.coalesce(wire.truthy(_field(F.col("_obj"), "heartbeat")), F.lit(False))
    return df.withColumn("is_heartbeat", F.when(F.col("_fast"), F.lit(False)).otherwise(hb))


def _finish(df: DataFrame, checks, typed: dict[str, Column],
            fast_typed: dict[str, Column] | None = None) -> DataFrame:
    reason = wire.reason(*checks)
    fast = F.col("_fast")
    out = df.withColumn("reason", F.when(fast, F.lit(None).cast("string"))
                        .otherwise(F.when(~F.col("is_heartbeat"), reason)))
    fields = {}
    for name, col in typed.items():
        slow = F.when(F.col("reason").isNull() & ~F.col("is_heartbeat"), col)
        if fast_typed:
            slow = F.when(fast, fast_typed[name]).otherwise(slow)
        fields[name] = slow
    out = out.withColumns(fields)
    return out.drop("_v", "_obj", "_arr", "_elems", "_fast", "_parts")


def _groups(names: list[str]) -> dict[str, Column]:
    """The captured fields of a canonical message, by name, in capture order."""
    return {n: F.col("_parts")[i] for i, n in enumerate(names)}


def classify_requests(msgs: DataFrame) -> DataFrame:
    """Battery requests: keys exactly id, batteryId, requestType."""
    df = _with_heartbeat(_base(msgs, REQUEST_FAST_RE, 3))
    o = F.col("_obj")
    keys = ["id", "batteryId", "requestType"]
    checks = [
        (F.col("value").isNotNull() & F.col("_v").isNotNull(), "not_json"),
        (o.isNotNull(), "wrong_shape"),
        (wire.keys_within(o, keys), "unknown_key"),
        (wire.has_keys(o, keys), "missing_field"),
        (wire.non_empty_string(_field(o, "id")) & wire.non_empty_string(_field(o, "batteryId"))
         & _enum(_field(o, "requestType"), REQUEST_TYPES), "bad_value"),
    ]
    typed = {
        "request_id": wire.string_value(_field(o, "id")),
        "battery_id": wire.string_value(_field(o, "batteryId")),
        "request_type": wire.string_value(_field(o, "requestType")),
    }
    return _finish(df, checks, typed, _groups(list(typed)))


def classify_responses(msgs: DataFrame) -> DataFrame:
    """Coordinator responses; originalRequestType may be absent or null."""
    df = _with_heartbeat(_base(msgs, RESPONSE_FAST_RE, 4))
    o = F.col("_obj")
    allowed = ["id", "batteryId", "responseType", "originalRequestType"]
    required = ["id", "batteryId", "responseType"]
    orig = _field(o, "originalRequestType")
    checks = [
        (F.col("value").isNotNull() & F.col("_v").isNotNull(), "not_json"),
        (o.isNotNull(), "wrong_shape"),
        (wire.keys_within(o, allowed), "unknown_key"),
        (wire.has_keys(o, required), "missing_field"),
        (wire.non_empty_string(_field(o, "id")) & wire.non_empty_string(_field(o, "batteryId"))
         & _enum(_field(o, "responseType"), RESPONSE_TYPES)
         & (orig.isNull() | wire.is_json_null(orig) | _enum(orig, REQUEST_TYPES)), "bad_value"),
    ]
    typed = {
        "request_id": wire.string_value(_field(o, "id")),
        "battery_id": wire.string_value(_field(o, "batteryId")),
        "response_type": wire.string_value(_field(o, "responseType")),
        "original_request_type": wire.string_value(orig),
    }
    return _finish(df, checks, typed, _groups(list(typed)))


def classify_actions(msgs: DataFrame) -> DataFrame:
    """Battery action reports; ``id`` repeats the battery id and may be any string."""
    df = _with_heartbeat(_base(msgs, ACTION_FAST_RE, 3))
    o = F.col("_obj")
    keys = ["id", "batteryId", "actionType"]
    checks = [
        (F.col("value").isNotNull() & F.col("_v").isNotNull(), "not_json"),
        (o.isNotNull(), "wrong_shape"),
        (wire.keys_within(o, keys), "unknown_key"),
        (wire.has_keys(o, keys), "missing_field"),
        (wire.is_string(_field(o, "id")) & wire.non_empty_string(_field(o, "batteryId"))
         & _enum(_field(o, "actionType"), REQUEST_TYPES), "bad_value"),
    ]
    typed = {
        "action_id": wire.string_value(_field(o, "id")),
        "battery_id": wire.string_value(_field(o, "batteryId")),
        "action_type": wire.string_value(_field(o, "actionType")),
    }
    return _finish(df, checks, typed, _groups(list(typed)))


def _reading_ok(m: Column) -> Column:
    ts = _field(m, "timestamp")
    ok = (wire.is_string(ts) & wire.iso_instant(wire.string_value(ts)).isNotNull()
          & wire.is_string(_field(m, "location")) & wire.is_number(_field(m, "frequency")))
    for name in _READING_NUMBERS:
        f = _field(m, name)
        ok = ok & (f.isNull() | wire.is_json_null(f) | wire.is_number(f))
    return ok


def _typed_reading(m: Column) -> Column:
    ts_text = wire.string_value(_field(m, "timestamp"))
    return F.struct(
        wire.iso_instant(ts_text).alias("timestamp"),
        wire.string_value(_field(m, "location")).alias("location"),
        *[wire.number_value(_field(m, n)).alias(n) for n in ("voltage", "current", "frequency",
                                                             "consumption", "production")],
    )


def classify_frequency(msgs: DataFrame, require_time: bool = True) -> DataFrame:
    """Grid reading batches: a JSON array (possibly empty) of reading objects.

    A batch with any bad reading is invalid as a whole.  With
    ``require_time=False`` a reading whose timestamp is absent, null or
    unparseable does not invalidate its batch (used when the publish time
    replaces reading times).
    """
    df = _with_heartbeat(_base(msgs))
    df = df.withColumn("_arr", wire.as_array(F.col("_v")))
    df = df.withColumn("_elems", F.transform("_arr", wire.as_object))
    elems = F.col("_elems")
    required = ["timestamp", "location", "frequency"] if require_time else ["location", "frequency"]

    def ok(m: Column) -> Column:
        if require_time:
            return _reading_ok(m)
        base = wire.is_string(_field(m, "location")) & wire.is_number(_field(m, "frequency"))
        for name in _READING_NUMBERS:
            f = _field(m, name)
            base = base & (f.isNull() | wire.is_json_null(f) | wire.is_number(f))
        return base

    checks = [
        (F.col("value").isNotNull() & F.col("_v").isNotNull(), "not_json"),
        (F.col("_arr").isNotNull() & F.forall(elems, lambda m: m.isNotNull()), "wrong_shape"),
        (F.forall(elems, lambda m: wire.keys_within(m, READING_FIELDS)), "unknown_key"),
        (F.forall(elems, lambda m: wire.has_keys(m, required)), "missing_field"),
        (F.forall(elems, ok), "bad_value"),
    ]
    typed = {"readings": F.transform(elems, _typed_reading)}
    if not require_time:
        typed["raw_times"] = F.transform(elems, lambda m: wire.string_value(_field(m, "timestamp")))
    out = _finish(df, checks, typed)
    return (out.withColumn("n_readings", F.size("readings"))
            .withColumn("batch_time", F.array_max(F.transform("readings", lambda r: r["timestamp"]))))


CLASSIFIERS = {
    "frequency": classify_frequency,
    "requests": classify_requests,
    "responses": classify_responses,
    "actions": classify_actions,
}


def heartbeat_flags(msgs: DataFrame) -> DataFrame:
    """Messages with an ``is_heartbeat`` column, without full decoding."""
    return msgs.withColumn("is_heartbeat", wire.heartbeat(F.col("value")))


def drop_heartbeats(msgs: DataFrame) -> DataFrame:
    """Remove keep-alive messages and keep everything else, undecodable text included."""
    return msgs.where(~wire.heartbeat(F.col("value")))


def valid(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("is_heartbeat") & F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("is_heartbeat") & F.col("reason").isNotNull())


def first_per_id(valid_rows: DataFrame, id_col: str, payload: list[str]) -> DataFrame:
    """Keep the copy with the smallest (ts, msg_seq) per id.

    ``min`` over a struct orders by its fields in turn; the aggregate is
    computed partially before the shuffle on the id.
    """
    best = F.min(F.struct("ts", "msg_seq", *payload)).alias("_k")
    return (valid_rows.groupBy(id_col).agg(best)
            .select(id_col, *[F.col("_k")[c].alias(c) for c in ["ts", "msg_seq", *payload]]))


def first_per_content(valid_rows: DataFrame, payload: list[str]) -> DataFrame:
    """Collapse copies equal in run_id, ts and value; keep the smallest msg_seq.

    Copies share their text, so any copy's decoded payload is the kept one's.
    """
    return (valid_rows.groupBy("run_id", "ts", "value")
            .agg(F.min("msg_seq").alias("msg_seq"), *[F.any_value(c).alias(c) for c in payload]))


def decode_requests(msgs: DataFrame) -> DataFrame:
    """Valid battery requests, one per request id (earliest copy)."""
    rows = valid(classify_requests(msgs))
    out = first_per_id(rows, "request_id", ["battery_id", "request_type", "run_id"])
    return out.select("request_id", "battery_id", "request_type", "run_id", "ts", "msg_seq")


def decode_responses(msgs: DataFrame) -> DataFrame:
    """Valid coordinator responses, the first copy per request id."""
    rows = valid(classify_responses(msgs))
    out = first_per_id(rows, "request_id",
                       ["battery_id", "response_type", "original_request_type", "run_id"])
    return out.select("request_id", "battery_id", "response_type", "original_request_type",
                      "run_id", "ts", "msg_seq")


def decode_actions(msgs: DataFrame) -> DataFrame:
    """Valid action reports; exact redeliveries count once, distinct actions stay apart."""
    rows = valid(classify_actions(msgs))
    out = first_per_content(rows, ["battery_id", "action_type", "action_id"])
    return out.select("msg_seq", "battery_id", "action_type", "run_id", "ts", "action_id")


def decode_frequency(msgs: DataFrame) -> DataFrame:
    """Valid reading batches, redeliveries collapsed, readings typed in message order."""
    rows = valid(classify_frequency(msgs))
    out = first_per_content(rows, ["n_readings", "batch_time", "readings"])
    return out.select("msg_seq", "run_id", "ts", "n_readings", "batch_time", "readings")


def explode_readings(batches: DataFrame) -> DataFrame:
    """One row per reading with its 0-based position in the batch."""
    return (batches.select("msg_seq", "run_id", F.posexplode("readings").alias("pos", "r"))
            .select("msg_seq", F.col("pos").cast("int").alias("pos"), "run_id",
                    *[F.col("r")[f].alias(f) for f in READING_FIELDS]))


def restamp_readings(msgs: DataFrame, overwrite: bool = True) -> DataFrame:
    """Readings stamped with the message's publish time.

    With ``overwrite`` every reading takes the publish time; otherwise only
    readings whose own time is absent, null or unparseable do.  Batches must
    be valid apart from reading times; redeliveries are collapsed.
    """
    rows = valid(classify_frequency(msgs, require_time=False))
    batches = first_per_content(rows, ["readings", "raw_times"])
    exploded = batches.select(
        "msg_seq", "run_id", "ts",
        F.posexplode(F.arrays_zip(F.col("readings").alias("r"), F.col("raw_times").alias("t")))
        .alias("pos", "z"))
    own = F.col("z")["r"]["timestamp"]
    reading_time = F.col("ts") if overwrite else F.coalesce(own, F.col("ts"))
    return exploded.select(
        "msg_seq", F.col("pos").cast("int").alias("pos"), "run_id",
        F.col("z")["r"]["location"].alias("location"),
        own.alias("original_time"), reading_time.alias("reading_time"),
        F.col("z")["r"]["frequency"].alias("frequency"))


def encode_responses(decisions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire JSON of decided responses; null fields are written as JSON null.

    The columns in ``keep`` stay beside it.
    """
    payload = F.struct(
        F.col("request_id").alias("id"), F.col("battery_id").alias("batteryId"),
        F.col("response_type").alias("responseType"),
        F.col("request_type").alias("originalRequestType"))
    return decisions.select("request_id", "run_id", "ts", *keep,
                            F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def encode_actions(actions: DataFrame) -> DataFrame:
    """Wire JSON of battery actions: id is the battery id, as batteries send it."""
    payload = F.struct(F.col("battery_id").alias("id"), F.col("battery_id").alias("batteryId"),
                       F.col("action_type").alias("actionType"))
    return actions.select("request_id", "run_id", F.col("action_ts").alias("ts"),
                          F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))
