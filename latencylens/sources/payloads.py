"""Validate raw JSON request payloads into typed request events.

Payloads are parsed on the JVM into a VARIANT, and every field is checked by its
JSON type, so the whole validation stays inside whole-stage code generation:

* text fields (endpoint, method, user_id, session_id, commit_sha) must be JSON strings;
* integer fields accept integers, integral numbers (``200.0``) and integer strings
  (``"200"``); a fractional value is rejected;
* number fields accept numbers and numeric strings;
* ``timestamp`` is ISO-8601 text, naive text read as UTC, offsets converted to UTC;
  a missing timestamp means the receive time, while null or unparsable text rejects;
* ``error_message`` is a string or null.

Extra keys are ignored, text values are kept exactly, and nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latencylens.schemas import EVENT_COLUMNS

STRING_FIELDS = ["endpoint", "method", "user_id", "session_id", "commit_sha"]
INT_FIELDS = ["status_code", "db_query_count"]
FLOAT_FIELDS = ["latency_ms", "db_query_time_ms", "memory_mb"]

_INT_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT_TAGS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


_ZONE = r"([Zz]|[+-]\d{2}(:?\d{2})?)?"
_ISO_TIME = rf"^\d{{4}}-\d{{2}}-\d{{2}}([Tt ]\d{{2}}:\d{{2}}(:\d{{2}}([.,]\d+)?)?{_ZONE})?$"
_ISO_BASIC = rf"^(\d{{4}})(\d{{2}})(\d{{2}})[Tt](\d{{2}})(\d{{2}})(\d{{2}})([.,]\d+)?{_ZONE}$"
# The form that a cast reads as it is.
_CAST_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def iso_timestamp(text: Column) -> Column:
    """The instant of ISO-8601 text, null for any other text.

    Both forms count, with and without separators.  A time without a date, which a plain
    cast would put on the current day, and a named zone do not.
    """
    spaced = F.regexp_replace(text, _ISO_BASIC, "$1-$2-$3T$4:$5:$6$7$8")
    plain = F.regexp_replace(F.translate(spaced, "tz,", "TZ."), r"([+-]\d{2})(\d{2})$", "$1:$2")
    full = F.regexp_replace(plain, r"([T ]\d{2}:\d{2})(?=[Z+-]|$)", "$1:00")
    return F.when(text.rlike(_CAST_TIME), text).when(spaced.rlike(_ISO_TIME), full).try_cast("timestamp")


def _is_one_value(text: Column, listed: Column) -> Column:
    """True if the text is exactly one JSON value; ``listed`` is the parsed ``[text]``.

    The parser ignores what follows the end of the list.  Only a ``]`` in the text can end the
    list early; such a text must also parse as the value of a key.
    """
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return alone & (~text.contains("]") | keyed.isNotNull())


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and newlines included.

    A text from brace to brace has none, so most payloads skip the search for it.
    """
    bare = c.startswith("{") & c.endswith("}")
    return F.when(bare, c).otherwise(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _tag(x: Column) -> Column:
    """JSON type of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID...;
    null when the key is missing."""
    return F.schema_of_variant(x)


def _is_number(tag: Column) -> Column:
    return tag.isin(_INT_TAGS) | tag.startswith("DECIMAL") | (tag == "DOUBLE") | (tag == "FLOAT")


def _int_value(x: Column, tag: Column) -> Column:
    as_double = F.try_variant_get(x, "$", "double")
    integral = F.when(tag.isin(_INT_TAGS), F.try_variant_get(x, "$", "bigint")).when(
        _is_number(tag) & (as_double == F.floor(as_double)), F.try_variant_get(x, "$", "decimal(38,0)").cast("bigint")
    )
    text = F.try_variant_get(x, "$", "string")
    from_text = F.when((tag == "STRING") & text.rlike(_INT_TEXT), text.try_cast("bigint"))
    return F.coalesce(integral, from_text).try_cast("int")


def _float_value(x: Column, tag: Column) -> Column:
    text = F.try_variant_get(x, "$", "string")
    return F.when(_is_number(tag), F.try_variant_get(x, "$", "double")).when(
        (tag == "STRING") & text.rlike(_NUMBER_TEXT), text.try_cast("double")
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload row with typed event columns, ``received_at`` and ``reject_reason``.

    Valid rows have a null ``reject_reason``; rejected rows have null event columns.
    ``has_timestamp`` tells whether the payload carried its own event time.  A payload is
    parsed once, and its fields are taken in one pass over the object.
    """
    fields = STRING_FIELDS + INT_FIELDS + FLOAT_FIELDS + ["timestamp", "error_message"]
    as_object = f"struct<{', '.join(f'{n}: variant' for n in fields)}>"
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit("]")))
    staged = (
        payloads.select("value", "received_at", strip_ws(F.col("value")).alias("_text"))
        .withColumn("_listed", listed)
        .select(
            "value",
            "received_at",
            F.when(_is_one_value(F.col("_text"), F.col("_listed")), F.try_variant_get("_listed", "$[0]", as_object)).alias("_o"),
        )
        .select("value", "received_at", F.col("_o").isNotNull().alias("_is_object"), *[F.col(f"_o.{n}").alias(f"_f_{n}") for n in fields])
        .select("*", *[_tag(F.col(f"_f_{n}")).alias(f"_t_{n}") for n in fields])
    )

    cols: dict[str, Column] = {}
    for name in STRING_FIELDS:
        cols[name] = F.when(F.col(f"_t_{name}") == "STRING", F.try_variant_get(F.col(f"_f_{name}"), "$", "string"))
    for name in INT_FIELDS:
        cols[name] = _int_value(F.col(f"_f_{name}"), F.col(f"_t_{name}"))
    for name in FLOAT_FIELDS:
        cols[name] = _float_value(F.col(f"_f_{name}"), F.col(f"_t_{name}"))
    ts_tag = F.col("_t_timestamp")
    ts_text = F.when(ts_tag == "STRING", F.try_variant_get(F.col("_f_timestamp"), "$", "string"))
    cols["timestamp"] = F.when(ts_tag.isNull(), F.col("received_at")).otherwise(iso_timestamp(ts_text))
    err_tag = F.col("_t_error_message")
    cols["error_message"] = F.when(err_tag == "STRING", F.try_variant_get(F.col("_f_error_message"), "$", "string"))

    typed = staged.select(
        "value",
        "received_at",
        "_is_object",
        *[c.alias(n) for n, c in cols.items()],
        ts_tag.isNotNull().alias("_has_ts"),
        err_tag.alias("_err_tag"),
        *[F.col(f"_t_{n}") for n in STRING_FIELDS + INT_FIELDS + FLOAT_FIELDS],
    )
    checks: list[tuple[str, Column]] = [("not a JSON object", ~F.col("_is_object"))]
    for name in STRING_FIELDS + INT_FIELDS + FLOAT_FIELDS:
        tag = F.col(f"_t_{name}")
        checks.append((f"{name}: missing or null", tag.isNull() | (tag == "VOID")))
        checks.append((f"{name}: wrong type or value", F.col(name).isNull()))
    checks.append(("timestamp: null or not ISO-8601", F.col("timestamp").isNull()))
    checks.append(
        (
            "error_message: not a string",
            F.col("_err_tag").isNotNull() & ~F.col("_err_tag").isin("STRING", "VOID"),
        )
    )
    reason = F.coalesce(*[F.when(cond, F.lit(msg)) for msg, cond in checks])
    with_reason = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return with_reason.select(
        *[F.when(ok, F.col(c)).alias(c) for c in EVENT_COLUMNS],
        "received_at",
        "reject_reason",
        (ok & F.col("_has_ts")).alias("has_timestamp"),
        "value",
    )


def ingest_events(payloads: DataFrame) -> DataFrame:
    """Only the valid payloads, as request events.

    Each payload gives one event or none.  A filter on ``reject_reason`` would be moved before
    the parsing and repeat it for every field that the reason looks at.
    """
    event = F.array(F.struct(*EVENT_COLUMNS))
    return validate_payloads(payloads).select(F.inline(F.when(F.col("reject_reason").isNull(), event)))
