"""Tool calls in conversations: calls joined with their results, ordered, checked and written canonically.

An assistant message may hold calls, a tool message the result of one:

    {"tool_calls": [{"id": "c1", "name": "search", "arguments": {"query": "x"}, "needs": ["c0"]}]}
    {"call_id": "c1", "content": "found"}

`needs` names the calls whose results a call uses. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

_MESSAGE = ("tool_calls array<struct<id:string,name:string,arguments:string,needs:array<string>>>, "
            "call_id string, content string")

#: JSON types that a declared parameter type accepts, as the beginnings of Spark's names for them.
PARAMETER_TYPES = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}


def canonical_json(text: Column) -> Column:
    """The same JSON with keys sorted at every level and no blanks; null if it is not valid."""
    return F.to_json(F.try_parse_json(text))


def dependency_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of calls with an array `needs`.

    The level of a call without needs is 0, and that of others one above the highest of their needs.
    Needs that name no call of the conversation do not count. Calls on a cycle, or behind one, have
    no level.

    A level is the highest of a call's terms: a number, or a number above the level of a need. Each
    round puts the need's own terms in its place, which doubles how far the terms reach, so the
    rounds grow with the logarithm of the longest chain. Where calls have one need each, the terms
    never become more; otherwise they are at most the pairs of calls of a conversation.
    """
    nodes = calls.select("conv_id", "call_id")
    needs = (calls.select("conv_id", "call_id", F.explode(F.array_distinct("needs")).alias("need"))
             .join(nodes.withColumnRenamed("call_id", "need"), ["conv_id", "need"]))
    terms = stored(needs.select("conv_id", "call_id", "need", F.lit(1).alias("above")).union(
        nodes.select("conv_id", "call_id", F.lit(None).cast("string"), F.lit(0))), "level-terms")
    most = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    # A term that reaches further than there are calls goes round a cycle.
    while reach <= most and not terms.where("need is not null").isEmpty():
        own = terms.select("conv_id", F.col("call_id").alias("need"), F.col("need").alias("next"), F.col("above").alias("more"))
        further = terms.where("need is not null").join(own, ["conv_id", "need"]).select(
            "conv_id", "call_id", F.col("next").alias("need"), (F.col("above") + F.col("more")).alias("above"))
        terms = stored(terms.where("need is null").union(further).groupBy("conv_id", "call_id", "need").agg(
            F.max("above").alias("above")), "level-terms")
        reach *= 2
    return terms.groupBy("conv_id", "call_id").agg(
        F.when(F.count("need") == 0, F.max("above")).alias("level"))


def _faults(arguments: Column, declared: Column) -> Column:
    """What is wrong with the arguments of a call, given the declared parameters of its tool, in sorted order."""
    given = F.from_json(arguments, "map<string,variant>")
    missing = F.transform(F.filter(declared, lambda p: p["required"] & ~F.coalesce(
        F.map_contains_key(given, p["parameter"]), F.lit(False))), lambda p: F.concat(F.lit("missing "), p["parameter"]))

    def wrong(entry: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        own = F.filter(declared, lambda p: p["parameter"] == entry["key"])
        fits = F.lit(False)
        for name, accepted in PARAMETER_TYPES.items():
            starts = F.lit(False)
            for word in accepted:
                starts = starts | kind.startswith(word)
            fits = fits | ((F.get(own, F.lit(0))["type"] == name) & starts)
        return (F.when(F.size(own) == 0, F.concat(F.lit("unknown "), entry["key"]))
                .when(~F.coalesce(fits, F.lit(False)), F.concat(F.lit("wrong type "), entry["key"])))

    faults = F.array_compact(F.transform(F.map_entries(given), wrong))
    return (F.when(declared.isNull(), F.array(F.lit("unknown tool")))
            .when(F.try_parse_json(arguments).isNull() | given.isNull(), F.array(F.lit("arguments are not an object")))
            .otherwise(F.array_sort(F.concat(missing, faults))))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and per result without a call.

    `messages` has conv_id, turn, role and text; `tools` has tool, parameter, type (see
    PARAMETER_TYPES) and required. Columns of the result: conv_id, call_id, level, turn, tool,
    result_turn, status (linked, unanswered, or orphan for a result without a call), faults (array,
    empty for valid arguments) and canonical, the call and its result as one canonical JSON object.
    Ordered by level, turn and call_id, the calls of a conversation come after all that they need.

    Of calls with the same id in a conversation the first counts, as of results; equal turns go by
    text. Messages that are not such JSON, null and empty texts, and rows without conv_id or id
    give nothing. Other columns are ignored.
    """
    read = messages.where("conv_id is not null").select("conv_id", "turn", "role", F.from_json("text", _MESSAGE).alias("m"))
    asked = (read.where("role = 'assistant'").select("conv_id", "turn", F.explode("m.tool_calls").alias("call"))
             .where("call.id is not null"))
    calls = stored(asked.groupBy("conv_id", F.col("call.id").alias("call_id")).agg(
        F.min(F.struct(F.coalesce("turn", F.lit(2**62)).alias("place"), "turn", F.col("call.name").alias("tool"),
                       F.col("call.arguments").alias("arguments"), F.col("call.needs").alias("needs"))).alias("c"))
        .select("conv_id", "call_id", "c.turn", "c.tool", "c.arguments", "c.needs"), "calls")
    results = read.where("role = 'tool' and m.call_id is not null").groupBy("conv_id", F.col("m.call_id").alias("call_id")).agg(
        F.min(F.struct(F.coalesce("turn", F.lit(2**62)).alias("place"), "turn", F.col("m.content").alias("content"))).alias("r"))

    declared = tools.groupBy("tool").agg(F.array_sort(F.collect_set(F.struct(
        "parameter", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("declared"))
    linked = (calls.withColumn("called", F.lit(True)).join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "full")
              .join(dependency_levels(calls), ["conv_id", "call_id"], "left").join(declared, "tool", "left"))
    status = (F.when(F.col("called").isNull(), "orphan").when(F.col("r").isNull(), "unanswered").otherwise("linked"))
    canonical = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"),
                                   F.col("tool").alias("name"), F.col("r.content").alias("result")))
    return linked.select(
        "conv_id", "call_id", "level", "turn", "tool", F.col("r.turn").alias("result_turn"), status.alias("status"),
        F.when(F.col("called"), _faults(F.col("arguments"), F.col("declared"))).otherwise(
            F.array().cast("array<string>")).alias("faults"), canonical.alias("canonical"))
