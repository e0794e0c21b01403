"""Decoding and validating app-event payloads, entirely as Spark expressions.

A message value is parsed once into a VARIANT with `try_parse_json`.  The JSON
type of each documented field is read with `schema_of_variant`, so a field is
typed only when the sender used the documented JSON type (a quoted "2" is not
an integer).  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The nine documented event types, in lower case.
EVENT_TYPES = [
    "page_view", "product_view", "search", "add_to_cart", "remove_from_cart",
    "checkout_started", "login", "logout", "app_error",
]

# Documented payload fields and the JSON type each must have when present.
FIELD_KINDS = {
    "event_id": "string",
    "event_type": "string",
    "ts": "string",
    "user_id": "integer",
    "anon_id": "string",
    "session_id": "string",
    "page": "string",
    "device": "object",
    "product_id": "integer",
    "qty": "integer",
    "price": "number",
    "amount": "number",
    "currency": "string",
    "query": "string",
    "error_code": "string",
}
REQUIRED_FIELDS = ["event_id", "event_type", "ts"]

# Spark types of the typed payload columns.
FIELD_TYPES = {
    "event_id": "string",
    "event_type": "string",
    "user_id": "bigint",
    "anon_id": "string",
    "session_id": "string",
    "product_id": "bigint",
    "qty": "int",
    "price": "decimal(12,2)",
    "amount": "decimal(12,2)",
    "currency": "string",
    "query": "string",
    "page": "string",
    "error_code": "string",
}

# Quarantine reasons, in the order they are tested.
REASONS = ["null_value", "bad_json", "missing_field", "bad_type", "bad_time",
           "unknown_type"]

EARLIEST_EVENT_TIME = "2020-01-01 00:00:00"
MAX_CLOCK_AHEAD = "INTERVAL 1 DAY"

# ISO-8601 date-time with an explicit zone: Z or a numeric offset.
ISO_WITH_ZONE = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                 r"(Z|[+-]\d{2}(:?\d{2})?)$")

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

PAYLOAD = "_payload"


def json_kind(payload: Column, path: str) -> Column:
    """Variant type name at `path` ('BIGINT', 'STRING', 'OBJECT<...>', 'VOID'
    for JSON null), or null when the path is absent."""
    return F.schema_of_variant(F.variant_get(payload, path, "variant"))


def kind_matches(kind: Column, expected: str) -> Column:
    if expected == "integer":
        return kind.isin(_INTEGER_KINDS)
    if expected == "number":
        return (kind.isin(_INTEGER_KINDS + ["DOUBLE", "FLOAT"])
                | kind.startswith("DECIMAL"))
    if expected == "string":
        return kind == F.lit("STRING")
    if expected == "object":
        return kind.startswith("OBJECT")
    raise ValueError(expected)


def enclosed(value_text: Column) -> Column:
    """The text parsed as the first element of an array that a null ends.

    The parser stops after the first value and accepts whatever follows it.
    Within the array, anything after the text's own value is a syntax error or
    shifts the null, so `only_object` can tell.
    """
    return F.try_parse_json(F.concat(F.lit("["), value_text, F.lit(",null]")))


def only_object(parsed: Column) -> Column:
    """The one JSON object of an `enclosed` text; null for any other text."""
    def kind(i: int) -> Column:
        return json_kind(parsed, f"$[{i}]")
    # Only objects can be read as structs; the kind of an object would list the
    # kinds of all that it holds.
    one = (F.try_variant_get(parsed, "$[0]", "struct<`_`:variant>").isNotNull()
           & (kind(1) == "VOID") & kind(2).isNull())
    return F.when(one, F.try_variant_get(parsed, "$[0]", "variant"))


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normal_event_type(c: Column) -> Column:
    """An event type in lower case without spaces around it."""
    # Nearly all come without spaces, which are costly to look for.
    return F.when(F.lower(c).isin(EVENT_TYPES), F.lower(c)).otherwise(
        F.lower(strip_spaces(c)))


def parse_event_time(ts_text: Column) -> Column:
    """Timestamp of an ISO-8601 string with zone; null if it does not parse."""
    return F.when(ts_text.rlike(ISO_WITH_ZONE),
                  F.try_to_timestamp(ts_text))


def pinned(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add `cols`, each computed exactly once per row.

    The columns come out of a one-row generator, so the optimizer cannot
    inline their expressions into later filters or projections.  Without this
    a filter on a derived column is pushed below the projection and the JSON
    text is parsed again for every reference.
    """
    row = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(row)))


DEVICE_FIELDS = ["os", "app_version", "ua"]

# One struct-shaped cast per message reads every documented field at once, as raw
# variants.  They tell each JSON type and are typed one by one.
_VARIANTS = ("struct<" + ",".join(f"`{f}`:variant" for f in FIELD_KINDS)
             + ">")
_DEVICE_VARIANTS = ("struct<" + ",".join(f"`{f}`:variant"
                                         for f in DEVICE_FIELDS) + ">")


def with_payload(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed payload, its JSON kinds and the typed payload columns.

    Adds: `_payload` (variant), `_is_object`, `_k_<field>` (JSON kind of each
    documented field), typed columns per FIELD_TYPES, `event_time`, `os`,
    `app_version`, `ua`, `_ts_text`, `_type` (the event type in lower
    case without spaces around it).  Fields of the wrong JSON type are null.
    """
    text = F.col(value_col).cast("string")
    df = pinned(records, {"_enclosed": enclosed(text)})
    df = pinned(df, {PAYLOAD: only_object(F.col("_enclosed"))}).drop(
        "_enclosed")
    p = F.col(PAYLOAD)
    df = df.withColumn("_is_object", p.isNotNull())
    obj = F.col("_is_object")
    df = pinned(df, {
        "_raw": F.when(obj, F.try_variant_get(p, "$", _VARIANTS)),
        "_raw_device": F.when(obj, F.try_variant_get(p, "$.device",
                                                     _DEVICE_VARIANTS))})
    kinds = {_kind_col(f): F.schema_of_variant(F.col("_raw")[f])
             for f in FIELD_KINDS if f != "device"}
    kinds[_kind_col("device")] = F.when(
        F.col("_raw_device").isNotNull(), F.lit("OBJECT")).otherwise(
        F.schema_of_variant(F.col("_raw")["device"]))
    for f in DEVICE_FIELDS:
        kinds[_kind_col(f"device.{f}")] = F.schema_of_variant(
            F.col("_raw_device")[f])
    df = pinned(df, kinds)

    def typed(f: str, kind: str, spark_type: str) -> Column:
        return F.when(kind_matches(F.col(_kind_col(f)), kind),
                      F.try_variant_get(F.col("_raw")[f], "$", spark_type))

    # Text is not pinned, so that fields nobody reads are never made.
    df = df.withColumns({f: typed(f, FIELD_KINDS[f], t) for f, t in FIELD_TYPES.items()
                         if t == "string"} | {
        f: F.when(F.col(_kind_col(f"device.{f}")) == "STRING",
                  F.try_variant_get(F.col("_raw_device")[f], "$", "string"))
        for f in DEVICE_FIELDS})
    df = pinned(df, {f: typed(f, FIELD_KINDS[f], t) for f, t in FIELD_TYPES.items()
                     if t != "string"} | {"_ts_text": typed("ts", "string", "string")})
    return pinned(df, {
        "event_time": parse_event_time(F.col("_ts_text")),
        "_type": normal_event_type(F.col("event_type"))}).drop("_raw", "_raw_device")


def _kind_col(field: str) -> str:
    return "_k_" + field.replace(".", "_")


def _present(field: str) -> Column:
    k = F.col(_kind_col(field))
    return k.isNotNull() & (k != "VOID")


def invalid_reason(record_time: str = "timestamp",
                   value_col: str = "value") -> Column:
    """First failing validation rule of a message, or null when it is valid.

    Needs the columns added by `with_payload`.
    """
    v = F.col(value_col)
    missing = None
    for f in REQUIRED_FIELDS:
        cond = ~_present(f)
        missing = cond if missing is None else (missing | cond)
    bad_type = None
    for f, kind in FIELD_KINDS.items():
        cond = ~kind_matches(F.col(_kind_col(f)), kind) & _present(f)
        if kind in ("integer", "number"):  # too large for its column
            cond = cond | (_present(f) & F.col(f).isNull())
        bad_type = cond if bad_type is None else (bad_type | cond)
    et = F.col("event_time")
    bad_time = (et.isNull()
                | (et < F.lit(EARLIEST_EVENT_TIME).cast("timestamp"))
                | (et > F.col(record_time) + F.expr(MAX_CLOCK_AHEAD)))
    unknown = ~F.col("_type").isin(EVENT_TYPES)
    return (F.when(v.isNull() | (F.length(v) == 0), F.lit("null_value"))
            .when(~F.col("_is_object"), F.lit("bad_json"))
            .when(missing, F.lit("missing_field"))
            .when(bad_type, F.lit("bad_type"))
            .when(bad_time, F.lit("bad_time"))
            .when(unknown, F.lit("unknown_type")))


def drop_helper_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])
