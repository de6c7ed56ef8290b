"""Link tool calls to their results in chats, check the arguments, write canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latencylens.session import settle

_CALLS = "array<struct<id:string,function:struct<name:string,arguments:string>>>"
_SCHEMA = "properties map<string,struct<type:string,enum:array<string>>>, required array<string>"
#: Spark's readers take no string above 20 million characters unless told to.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
_STRICT = _ANY_LENGTH | {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: How a VARIANT's type is written, for each type of JSON Schema.
_TYPES = {
    "string": "^STRING$",
    "integer": r"^BIGINT$|^DECIMAL\(\d+,0\)$",
    "number": r"^BIGINT$|^DECIMAL|^DOUBLE$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY<",
    "object": "^OBJECT<",
    "null": "^VOID$",
}


def canonical_json(text: Column) -> Column:
    """JSON text without white space, its keys sorted and numbers in their shortest form.

    Null if the text is no JSON or repeats a key.
    """
    return F.to_json(F.from_json(text, "variant", _STRICT))


def argument_problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with a call's ``arguments`` (a map of VARIANTs), sorted.

    ``schema`` has the properties (type, enum) and required names of a JSON Schema.  A
    property without a type takes any value.  Null arguments are no JSON object.
    """
    properties = F.coalesce(schema["properties"], F.create_map().cast("map<string,struct<type:string,enum:array<string>>>"))
    types = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])

    def problem(entry: Column) -> Column:
        known, value = properties[entry["key"]], entry["value"]
        fits = F.rlike(F.schema_of_variant(value), types[known["type"]])
        listed = F.array_contains(known["enum"], F.try_variant_get(value, "$", "string"))
        return (
            F.when(~F.array_contains(F.map_keys(properties), entry["key"]), F.concat(F.lit("unknown "), entry["key"]))
            .when(~fits, F.concat(F.lit("type "), entry["key"]))
            .when(~listed, F.concat(F.lit("value "), entry["key"]))
        )

    missing = F.filter(F.coalesce(schema["required"], F.array().cast("array<string>")), lambda name: ~F.array_contains(F.map_keys(arguments), name))
    found = F.concat(
        F.transform(missing, lambda name: F.concat(F.lit("missing "), name)),
        F.array_compact(F.transform(F.map_entries(arguments), problem)),
    )
    return (
        F.when(schema.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(F.array_sort(found))
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """The messages, tool calls and tool results of all chats, linked and in order.

    ``messages`` has conv_id, turn, role, content, tool_calls (a JSON array of calls with id
    and function) and tool_call_id (set in results).  ``tools`` has name and parameters (a
    JSON Schema).  A call and a result with the same identifier in one chat belong
    together.  If an identifier comes again, the first call and the first result have it
    and the others are ``repeated``.

    Sorted by conv_id and place, every result stands right after its call, also if it came
    earlier, and all else keeps its turn.  There is one row per message, call and result,
    so a chat of any length is never gathered.

    Returns conv_id, place (an array to sort by), turn, role, call_id, status (``message``,
    ``answered``, ``unanswered``, ``result``, ``orphan`` or ``repeated``), problems (of a
    call's arguments) and json (canonical; null fields are left out).  Messages whose
    tool_calls are no such JSON count without calls.  Results without an identifier, and
    those whose call is missing, are orphans.  Rows with a null conv_id are never linked.
    Repeated rows are repeated calls and results.
    """
    said = messages.select("conv_id", F.col("turn").cast("int").alias("turn"), "role", "content", "tool_calls", "tool_call_id")
    calls = said.select("conv_id", "turn", F.posexplode(F.from_json("tool_calls", _CALLS, _ANY_LENGTH)).alias("call", "made")).select(
        "conv_id", "turn", "call", F.col("made.id").alias("call_id"), "made.function.name", "made.function.arguments"
    )
    results = said.where("role = 'tool'").select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "content")

    key = ["conv_id", "call_id"]
    made = calls.groupBy(*key).agg(F.min(F.struct("turn", "call")).alias("at"))
    answered = results.groupBy(*key).agg(F.min("turn").alias("answered"))
    # both sides have one row per identifier, so no chat makes a long hash chain
    links = settle(made.join(answered.hint("shuffle_hash"), key, "left").where("conv_id is not null and call_id is not null"))

    schemas = tools.where("name is not null").groupBy("name").agg(F.min("parameters").alias("parameters"))
    schemas = schemas.select("name", F.from_json("parameters", _SCHEMA).alias("schema"))
    checked = (
        calls.join(links, key, "left")
        .join(schemas, "name", "left")
        .withColumn("known", F.from_json("arguments", "map<string,variant>", _ANY_LENGTH))
        .withColumn("problems", argument_problems(F.col("known"), F.col("schema")))
    )
    first = F.struct("turn", "call") == F.col("at")
    no_call, none = F.lit(-1), F.lit(None).cast("string")
    call_rows = checked.select(
        "conv_id",
        F.array("turn", "call", F.lit(0), "turn").alias("place"),
        "turn",
        F.lit("assistant").alias("role"),
        "call_id",
        F.when(~F.coalesce(first, F.lit(True)), "repeated")
        .when(F.col("answered").isNotNull(), "answered")
        .otherwise("unanswered")
        .alias("status"),
        "problems",
        F.struct(
            F.coalesce(canonical_json(F.col("arguments")), "arguments").alias("arguments"),
            F.col("call_id").alias("id"),
            "name",
            F.lit("assistant").alias("role"),
        ).alias("body"),
    )
    found = F.col("at").isNotNull()
    result_rows = results.join(links, key, "left").select(
        "conv_id",
        F.when(found, F.array("at.turn", "at.call", F.lit(1), "turn"))
        .otherwise(F.array("turn", no_call, F.lit(1), "turn"))
        .alias("place"),
        "turn",
        F.lit("tool").alias("role"),
        "call_id",
        F.when(~found, "orphan").when(F.col("turn") > F.col("answered"), "repeated").otherwise("result").alias("status"),
        F.array().cast("array<string>").alias("problems"),
        F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")).alias("body"),
    )
    message_rows = said.where("role is null or role != 'tool'").select(
        "conv_id",
        F.array("turn", no_call, F.lit(0), "turn").alias("place"),
        "turn",
        "role",
        none.alias("call_id"),
        F.lit("message").alias("status"),
        F.array().cast("array<string>").alias("problems"),
        F.struct("content", "role").alias("body"),
    )
    # the fields of a body are strings in sorted order, so its JSON is canonical as written
    parts = [rows.withColumn("json", F.to_json("body")).drop("body") for rows in (message_rows, call_rows, result_rows)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
