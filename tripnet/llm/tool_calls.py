"""Links the tool calls of chats with their results, for training on tool use.

An assistant message may hold calls and a tool message one result, as JSON::

    {"tool_calls": [{"id": "a1", "name": "search", "arguments": {"query": "rain"}}]}
    {"tool_call_id": "a1", "content": "..."}

An argument ``"result:a1"`` stands for the result of call ``a1``, so calls
form a graph, and a call can run once those it needs have run.  Calls are
joined to results by conversation and identifier, put in an order that
respects the graph, checked against the tools' parameters, and written as
canonical JSON: keys sorted, no white space.

Everything is DataFrame expressions, and nothing is gathered by conversation,
so one conversation may hold any share of the calls.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripnet.checkpoints import cut_lineage

CALLS = "tool_calls array<struct<id string, name string, arguments string>>"
RESULT = "tool_call_id string, content string"
REFERENCE = '"result:([^"]+)"'

# JSON types by how Spark names the type of a parsed value.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


class Parameter(NamedTuple):
    type: str
    required: bool = False


def argument_errors(name: Column, arguments: Column, tools: Mapping[str, Mapping[str, Parameter]]) -> Column:
    """What is wrong with a call's arguments; an empty array for a valid call.

    Tools are written into the plan, so this suits catalogues of some dozen.
    """
    parsed = F.try_parse_json(arguments)
    kinds = F.schema_of_variant(parsed)
    errors = F.array(F.lit("unknown tool"))
    for tool, parameters in tools.items():
        problems = []
        for parameter, (kind, required) in parameters.items():
            value = F.try_variant_get(parsed, f"$.{parameter}", "variant")
            absent = F.coalesce(F.schema_of_variant(value) == "VOID", F.lit(True))
            fits = F.schema_of_variant(value).rlike(f"^({TYPES[kind]})$")
            missing = F.lit(f"missing {parameter}" if required else None)
            problems.append(F.when(absent, missing).when(~fits, F.lit(f"{parameter} is no {kind}")))
        known = F.array(*map(F.lit, parameters)).cast("array<string>")
        extra = F.transform(F.array_except(F.json_object_keys(arguments), known), lambda key: F.concat(F.lit("unexpected "), key))
        found = F.concat(F.array_compact(F.array(*problems).cast("array<string>")), F.coalesce(extra, F.array().cast("array<string>")))
        errors = F.when(name == tool, found).otherwise(errors)
    is_object = F.coalesce(kinds.startswith("OBJECT"), F.lit(False))
    return F.when(is_object, errors).otherwise(F.array(F.lit("arguments are no object")))


def _steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, id, step)``: 0 for calls that need no other, else one more than the latest they need.

    Calls in a circle, or needing a call that isn't there, are left out.
    One round settles all calls of a step.
    """
    needs = calls.select("conv_id", "id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needed"))
    needs = needs.groupBy("conv_id", "id", "needed").agg(F.lit(1).alias("one"))
    needs = cut_lineage(needs.join(needs.groupBy("conv_id", "id").agg(F.count("*").alias("needs")), ["conv_id", "id"]))
    waiting = needs.select("conv_id", "id").distinct()
    settled = cut_lineage(calls.select("conv_id", "id", F.lit(0).alias("step")).distinct().join(waiting, ["conv_id", "id"], "left_anti"))
    while True:
        done = settled.select("conv_id", F.col("id").alias("needed"), "step")
        ready = needs.join(done, ["conv_id", "needed"]).groupBy("conv_id", "id").agg(
            (F.max("step") + 1).alias("step"), F.count("*").alias("met"), F.first("needs").alias("needs")
        )
        ready = ready.where("met = needs").select("conv_id", "id", "step").join(settled, ["conv_id", "id"], "left_anti")
        ready = cut_lineage(ready)
        if ready.isEmpty():
            return settled
        settled = cut_lineage(settled.union(ready))


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping[str, Parameter]]) -> DataFrame:
    """``(conv_id, step, turn, call_id, name, errors, answered, record)``, one row per call.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; texts that
    are no such JSON hold no calls.  Sorting a conversation by ``step``,
    ``turn`` and ``call_id`` puts every call after those it needs; ``step``
    is null for calls that can never run.  ``record`` is the call with its
    result as canonical JSON.  If several results name one call, that of the
    earliest turn counts (ties: the smaller text).  Calls without an id or
    conversation are left out, as nothing can be linked to them.
    """
    told = messages.where(F.col("role") == "assistant").select("conv_id", "turn", F.from_json("text", CALLS)["tool_calls"].alias("calls"))
    calls = told.select("conv_id", "turn", F.inline("calls")).where("conv_id is not null and id is not null")
    calls = cut_lineage(calls)
    heard = messages.where(F.col("role") == "tool").select("conv_id", "turn", F.from_json("text", RESULT).alias("r"))
    first = F.min(F.struct("turn", F.col("r")["content"].alias("content"))).alias("first")
    results = heard.groupBy("conv_id", F.col("r")["tool_call_id"].alias("id")).agg(first)
    linked = calls.join(results, ["conv_id", "id"], "left").join(_steps(calls), ["conv_id", "id"], "left")
    record = F.struct(
        F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.lit(None)))).alias("arguments"),
        "id", "name", F.col("first")["content"].alias("result"),
    )
    text = F.concat(F.lit('{"arguments":'), record["arguments"], F.lit(","), F.substring(F.to_json(record.dropFields("arguments")), 2, 2**31 - 1))
    return linked.select(
        "conv_id", "step", "turn", F.col("id").alias("call_id"), "name",
        argument_errors(F.col("name"), F.col("arguments"), tools).alias("errors"),
        F.col("first").isNotNull().alias("answered"), text.alias("record"),
    )
