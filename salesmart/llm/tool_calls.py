"""Link tool calls of conversations with their results and write them in canonical form.

Calls and results meet by their identifier. Calls are levelled so that each comes after all
those whose results it uses, their arguments are held against the tools' schemas, and each link
becomes one JSON object with sorted keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_work_folder

#: Parameters of a tool: JSON type (string, integer, number, boolean, array, object), required or not.
ToolSchema = Mapping[str, tuple[str, bool]]
_KINDS = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def argument_errors(tools: Mapping[str, ToolSchema]) -> Column:
    """What is wrong with `arguments` (JSON text) for the tool `name`; empty if nothing is."""
    parsed = F.try_parse_json("arguments")
    keys = F.coalesce(F.json_object_keys("arguments"), F.array().cast("array<string>"))
    by_tool = F.array(F.lit("unknown tool"))
    for tool, schema in tools.items():
        found = [F.transform(F.array_except(keys, F.array(*map(F.lit, schema)).cast("array<string>")), lambda k: F.concat(F.lit("unexpected "), k))]
        for key, (kind, required) in schema.items():
            value = F.schema_of_variant(F.try_variant_get(parsed, f"$['{key}']", "variant"))
            there = F.array_contains(keys, key)
            wrong = F.when(there & ~F.coalesce(value.rlike(f"^({_KINDS[kind]})$"), F.lit(False)), F.lit(f"{key} is no {kind}"))
            found.append(F.array(F.when(~there, F.lit(f"{key} is missing")).otherwise(wrong) if required else wrong))
        by_tool = F.when(F.col("name") == tool, F.array_compact(F.concat(*found))).otherwise(by_tool)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    return F.when(is_object, by_tool).otherwise(F.array(F.lit("arguments are no JSON object")))


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level: 0, or one more than the highest of the calls named in `after`.

    Each round doubles the distance that is looked back, so long chains take few rounds. An
    `after` that names no call counts as none; calls that wait for each other, or for such
    calls, have no level.
    """
    spark = calls.sparkSession
    folder = new_work_folder(spark, "levels")
    keys = ["conv_id", "call_id"]
    nodes = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").select(*keys, F.explode_outer("after").alias("after"))
    known = nodes.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("level")).distinct()

    def farthest(steps: DataFrame) -> DataFrame:
        """Of several ways back to the same call the longest counts."""
        return steps.groupBy(*keys, "back").agg(F.max("level").alias("level"))

    steps = farthest(
        nodes.join(known, ["conv_id", "after"], "left").select(
            *keys, F.when(F.col("level") == 1, F.col("after")).alias("back"), F.coalesce("level", F.lit(0)).cast("bigint").alias("level")
        )
    )
    turn, most = 0, None
    while True:
        steps.write.parquet(f"{folder}/{turn}")
        steps = spark.read.parquet(f"{folder}/{turn}")
        total, waiting = steps.agg(F.count("*"), F.count("back")).first()
        most = total if most is None else most
        if not waiting or 2**turn > most:
            return steps.groupBy(*keys).agg(F.when(F.count("back") == 0, F.max("level")).alias("level"))
        earlier = steps.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("level").alias("more"))
        moved = steps.where("back IS NOT NULL").join(earlier, ["conv_id", "back"])
        steps = farthest(
            steps.where("back IS NULL").unionByName(
                moved.select(*keys, F.col("further").alias("back"), (F.col("level") + F.col("more")).alias("level"))
            )
        )
        turn += 1


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: Mapping[str, ToolSchema]) -> DataFrame:
    """One row for each call, and for each id of results that no call has.

    `calls` has conv_id, call_id, turn, name, arguments (JSON text) and after (array of the
    calls whose results it uses, or null); `results` has conv_id, call_id, turn and content. Returned are
    conv_id, call_id, turn, level, status, errors and message, the canonical JSON. Sorted by
    level, then turn, a conversation's calls follow what they use. The first result of an id
    counts. The status is `linked`, `invalid` (see errors), `repeated` (several calls share
    the id), `unanswered` or `orphan` (a result without a call). Calls without an id never
    link. Other columns are left out.
    """
    keys = ["conv_id", "call_id"]
    answers = (
        results.where("call_id IS NOT NULL")
        .groupBy(*keys)
        .agg(F.min(F.struct("turn", "content")).alias("first"))
        .select(*keys, F.col("first.turn").alias("answered"), F.col("first.content").alias("content"), F.lit(True).alias("is_answered"))
    )
    asked = calls.select(*keys, "turn", "name", "arguments", argument_errors(tools).alias("errors"), F.lit(True).alias("is_call"))
    levels = call_levels(calls)
    counts = calls.groupBy(*keys).agg(F.count("*").alias("n"))
    rows = asked.join(levels.join(counts, keys), keys, "left").join(answers, keys, "full")
    status = (
        F.when(F.col("is_call").isNull(), "orphan")
        .when(F.col("n") > 1, "repeated")
        .when(F.size("errors") > 0, "invalid")
        .when(F.col("is_answered").isNull(), "unanswered")
        .otherwise("linked")
    )
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("text"))))
    # Fields stand in alphabetical order, and parsed objects keep their keys sorted.
    message = F.to_json(
        F.struct(
            F.try_parse_json(arguments).alias("arguments"),
            F.col("call_id").alias("id"),
            "name",
            F.col("content").alias("result"),
        )
    )
    none = F.array().cast("array<string>")
    return rows.select(
        *keys, F.coalesce("turn", "answered").alias("turn"), "level", status.alias("status"), F.coalesce("errors", none).alias("errors"), message.alias("message")
    )
