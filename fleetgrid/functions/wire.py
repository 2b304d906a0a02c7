"""Column expressions that check and read wire JSON strictly.

Messages arrive as JSON text.  They are parsed once into a VARIANT with
``try_parse_json`` (null when the text is not JSON), and every check below
looks at the exact JSON type reported by ``schema_of_variant``: a number is
never accepted where a string is required, nor the reverse.  Everything stays
inside the JVM, so these expressions take part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# ISO-8601 UTC instant ending in Z with 0 to 9 fraction digits.
ISO_INSTANT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def parse(value: Column) -> Column:
    """VARIANT of the JSON text, or null if it is not JSON.

    The parser stops after the first value.  Text that goes on after it fails
    to parse as the only element of an array or as the only member of an object.
    """
    element = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_parse_json(value))


def json_type(v: Column) -> Column:
    """Exact JSON type of a VARIANT: STRING, BIGINT, DOUBLE, DECIMAL(p,s),
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null for SQL null."""
    return F.schema_of_variant(v)


def as_object(v: Column) -> Column:
    """map<string, variant> of a JSON object, null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """array<variant> of a JSON array, null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("VOID"), F.lit(False))


def string_value(v: Column) -> Column:
    """The string held by a JSON string, else null."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """The number held by a JSON number as a double, else null."""
    return F.when(is_number(v), F.variant_get(v, "$", "double"))


def non_empty_string(v: Column) -> Column:
    return is_string(v) & (F.length(F.variant_get(v, "$", "string")) > 0)


def truthy(v: Column) -> Column:
    """JavaScript-style truthiness of a JSON value: true, a non-zero number,
    a non-empty string, an object or an array.  Null/absent is false."""
    t = json_type(v)
    return (
        F.when(v.isNull(), F.lit(False))
        .when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(F.variant_get(v, "$", "string")) > 0)
        .when(t.rlike(_NUMBER_TYPES), F.variant_get(v, "$", "double") != 0)
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(True))
        .otherwise(F.lit(False))
    )


def heartbeat(value: Column) -> Column:
    """True when the text is a JSON object whose ``heartbeat`` is truthy."""
    obj = as_object(parse(value))
    return F.coalesce(truthy(obj["heartbeat"]), F.lit(False))


def keys_within(obj: Column, allowed: list[str]) -> Column:
    """All keys of the object are among ``allowed``."""
    allowed_arr = F.array(*[F.lit(k) for k in allowed])
    return F.forall(F.map_keys(obj), lambda k: F.array_contains(allowed_arr, k))


def has_keys(obj: Column, required: list[str]) -> Column:
    """The object holds every key of ``required`` (value may be JSON null)."""
    cond = F.lit(True)
    for k in required:
        cond = cond & F.map_contains_key(obj, F.lit(k))
    return cond


def iso_instant(text: Column) -> Column:
    """Timestamp of an ISO-8601 UTC instant ending in Z, null if malformed.

    The shape is checked first, so local times, offsets and other layouts are
    rejected; the cast then rejects impossible dates.  Spark keeps
    microseconds, so digits beyond the sixth are dropped.
    """
    return F.when(text.rlike(ISO_INSTANT_RE), text.try_cast("timestamp"))


def reason(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, or null when all pass.

    Each check is (passes, label); checks are evaluated in order.
    """
    expr = None
    for passes, label in checks:
        cond = ~F.coalesce(passes, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
