"""Chat records with tool calls: link calls to results, order them, check their arguments, write canonical JSON.

A call's arguments may use the result of another call by the object ``{"$ref": "<call id>"}``. Calls and
results are joined by conversation and call identifier, calls are put in topological order of their
references, and arguments are checked against the tool's parameters. Everything is written as canonical
JSON: keys in order, no white space, one form for each number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.storage import saved
from gavel.session import work_dir

# How the types of a schema appear as SQL types of parsed JSON values.
TYPES: dict[str, str] = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE", "boolean": "BOOLEAN", "array": "ARRAY.*",
    "object": "OBJECT.*",
}
# A reference stands for a value of any type.
REFERENCE_TYPE = r"OBJECT<`\$ref`: STRING>"
REFERENCE = r'"\$ref":"([^"\\]*)"'


def canonical_json(text: Column) -> Column:
    """A JSON text in canonical form; NULL if it isn't valid or repeats a key."""
    return F.to_json(F.try_parse_json(text))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts such as ``missing query``.

    ``parameters`` maps names to ``struct<type, required>``; NULL stands for an unknown tool. The arguments
    must be a JSON object.
    """
    parsed = F.try_parse_json(arguments)
    given = F.map_entries(F.try_variant_get(parsed, "$", "map<string, variant>"))
    types = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    absent = F.filter(F.map_entries(parameters), lambda p: p["value"]["required"] & ~F.exists(given, lambda g: g["key"] == p["key"]))

    def wrong(g: Column) -> Column:
        wanted, found = F.try_element_at(parameters, g["key"])["type"], F.schema_of_variant(g["value"])
        fits = F.regexp_like(found, F.concat(F.lit(f"^(?:{REFERENCE_TYPE}|"), F.coalesce(F.try_element_at(types, wanted), F.lit(".*")), F.lit(")$")))
        return F.when(wanted.isNull(), F.concat(F.lit("unknown "), g["key"])).when(~fits, F.concat(F.lit("type of "), g["key"]))

    found = F.concat(F.transform(absent, lambda p: F.concat(F.lit("missing "), p["key"])), F.array_compact(F.transform(given, wrong)))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("not a JSON object"))).otherwise(F.sort_array(found)))


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of the calls whose references end: greater than those of the calls they refer to.

    Where every reference of a conversation points to an earlier turn, the order of turns is valid, and ``level``
    is the place in it. Other conversations take rounds, each of which settles the calls whose references are
    settled. Calls in a circle of references, and those that refer to them, do not appear.
    """
    known = calls.select("conv_id", F.col("call_id").alias("needs"), F.col("turn").alias("_needs_turn"))
    needs = saved(calls.select("conv_id", "call_id", "turn", F.explode(F.array_distinct("references")).alias("needs"))
                  .join(known, ["conv_id", "needs"]), "references")
    forward = saved(needs.where("NOT coalesce(_needs_turn < turn, false)").select("conv_id").distinct(), "forward-references")
    in_turn = Window.partitionBy("conv_id").orderBy("turn", "call_id")
    by_turn = calls.join(forward, "conv_id", "left_anti").select("conv_id", "call_id", (F.row_number().over(in_turn) - 1).alias("level"))
    if forward.isEmpty():
        return by_turn
    needs, rest = (df.join(forward, "conv_id", "left_semi") for df in (needs.select("conv_id", "call_id", "needs"), calls))
    waiting = needs.select("conv_id", "call_id").distinct()
    first = rest.join(waiting, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.lit(0).alias("level"))
    # All settled calls are in one folder, so the plan of a round is as short as the first one's.
    path, n = work_dir(calls.sparkSession, "levels"), -1
    first.write.parquet(path)
    while True:
        settled = calls.sparkSession.read.schema(first.schema).parquet(path)
        if (now := settled.count()) == n:
            return by_turn.unionByName(settled)
        n = now
        of_needs = settled.select("conv_id", F.col("call_id").alias("needs"), "level")
        ready = (needs.join(settled, ["conv_id", "call_id"], "left_anti").join(of_needs, ["conv_id", "needs"], "left")
                 .groupBy("conv_id", "call_id").agg((F.max("level") + 1).alias("level"), F.count_if(F.col("level").isNull()).alias("_open"))
                 .where("_open = 0").drop("_open"))
        ready.write.mode("append").parquet(path)


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Linked calls: ``conv_id, call_id, turn, level, answered, errors, record``.

    ``messages`` has ``conv_id, turn, text, call_id, tool, arguments``. A row with a tool is a call, and one
    with a call identifier alone is a result. ``tools`` has ``tool`` and ``parameters``. Within a
    conversation, calls sorted by ``level`` come after those they refer to; ``level`` is NULL for calls in a
    circle. ``record`` is the call with its result as canonical JSON. If an identifier repeats in a
    conversation, the earliest call and the earliest result count. Results without a call are left out, as
    are rows without a conversation or identifier. Invalid arguments are kept as text in the record.
    """
    given = messages.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    first = F.struct("turn", "tool", "arguments")
    calls = given.where("tool IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min(first).alias("call")).select("conv_id", "call_id", "call.*")
    canonical = canonical_json(F.col("arguments"))
    calls = saved(calls.join(tools.select("tool", "parameters"), "tool", "left").select(
        "conv_id", "call_id", "turn", "tool", F.coalesce(canonical, F.to_json(F.struct(F.col("arguments").alias("text")))).alias("arguments"),
        argument_errors(F.col("arguments"), F.col("parameters")).alias("errors"),
        F.coalesce(F.regexp_extract_all(canonical, F.lit(REFERENCE), F.lit(1)), F.array().cast("array<string>")).alias("references")), "calls")
    results = (given.where("tool IS NULL").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "text")).alias("_result"))
               .select("conv_id", "call_id", F.col("_result.text").alias("result"), F.lit(True).alias("answered")))
    linked = calls.join(results, ["conv_id", "call_id"], "left").join(_levels(calls), ["conv_id", "call_id"], "left")
    text = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"), "result"))
    # Arguments are JSON already; keys come in order, with the arguments before the others.
    record = F.concat(F.lit('{"arguments":'), "arguments", F.lit(","), F.substring(text, 2, 2**31 - 1))
    return linked.select("conv_id", "call_id", "turn", "level", F.coalesce("answered", F.lit(False)).alias("answered"), "errors",
                         canonical_json(record).alias("record"))
