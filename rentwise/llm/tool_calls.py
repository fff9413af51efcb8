"""Chats with tool calls: each result is linked to its call, put after it, and written as JSON.

Calls and results are joined by identifier.  A result that was logged before its call moves behind
it, and so does all that answers calls of that result in turn.  So sorting by ``order_turn``,
``order_step`` and ``turn`` is a topological order, however long the chains are.  Arguments are
checked against the tools' schemas, and every message becomes one line of canonical JSON: sorted
keys, no white space.  Only DataFrame functions are used, and no conversation is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.frames import saved

# The types that a schema may name, and how Spark names the JSON values that fit them.
TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY",
    "object": "^OBJECT",
}
Schemas = dict[str, dict[str, tuple[str, bool]]]


def arguments_error(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments, or null.

    ``schemas`` gives for each tool the type of each field and whether it is required.  Arguments must
    be a JSON object that holds all required fields, no others than those named, each of its type.
    """
    parsed = F.try_parse_json(arguments)
    checks = F.when(~name.isin(*schemas) | name.isNull(), "unknown tool") if schemas else F.when(F.lit(True), "unknown tool")
    checks = checks.when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"), "not a JSON object")
    for tool, fields in schemas.items():
        known = F.array(*map(F.lit, fields)) if fields else F.array().cast("array<string>")
        checks = checks.when((name == tool) & (F.size(F.array_except(F.json_object_keys(arguments), known)) > 0), "unknown field")
        for field, (kind, required) in fields.items():
            found = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
            if required:
                checks = checks.when((name == tool) & (found.isNull() | (found == "VOID")), f"missing field: {field}")
            checks = checks.when((name == tool) & found.isNotNull() & (found != "VOID") & ~found.rlike(TYPES[kind]), f"wrong type: {field}")
    return checks


def _behind_chains(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``call_turn`` and ``call_step``: where the message that makes each call stands.

    ``calls`` has ``up``, the call that this message answers itself.  The way up from each call doubles in
    every round, so a chain of a thousand calls takes ten.  Calls that answer each other in a circle
    have no such order; they and all behind them share a place, and sort by turn there.
    """
    ways = saved(calls.withColumn("steps", F.lit(1).cast("long")), "call-chains")
    most = ways.where("up IS NOT NULL").count()
    reach = 1
    while reach <= 2 * most and not ways.where("up IS NOT NULL").isEmpty():
        above = ways.select("conv_id", F.col("call_id").alias("up"), F.col("call_turn").alias("above_turn"), F.col("steps").alias("above_steps"), F.col("up").alias("above_up"))
        longer = ways.where("up IS NOT NULL").join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.greatest("call_turn", "above_turn").alias("call_turn"), F.col("above_up").alias("up"),
            (F.col("steps") + F.coalesce("above_steps", F.lit(0))).alias("steps"),
        )
        ways = saved(ways.where("up IS NULL").unionByName(longer), "call-chains")
        reach *= 2
    return ways.select("conv_id", "call_id", "call_turn", F.when(F.col("up").isNull(), F.col("steps")).otherwise(1).cast("int").alias("call_step"))


def linked_messages(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row for each message, with its place, the state of its links and its canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``calls`` (array of ``id``, ``name``, ``arguments``)
    and ``call_id``, the call that a tool's message answers.  Result columns: ``conv_id``, ``turn``,
    ``role``, ``order_turn``, ``order_step`` (1 for a result, 2 for the result of a call that a result makes, and so on), ``n_calls``,
    ``errors`` (one for each call with bad arguments: ``id: what``), ``n_unanswered``, ``orphan`` (a result
    without a call) and ``message``.  If a conversation gives an identifier twice, the first call has it.
    Repeated messages stay, each with the same links.
    Rows without ``conv_id`` are kept but link to nothing; a null text is left out of the JSON.  Arguments that
    are not valid JSON stay as they are, as a JSON string; missing ones are an empty object.
    """
    columns = ["conv_id", "turn", "role", "text", "calls", "call_id"]
    rows = messages.select(*columns)
    calls = rows.where("turn IS NOT NULL").select("conv_id", F.struct("turn", F.col("call_id").alias("up")).alias("at"), F.explode("calls.id").alias("call_id"))
    first = calls.groupBy("conv_id", "call_id").agg(F.min("at").alias("at")).select("conv_id", "call_id", F.col("at.turn").alias("call_turn"), "at.up")
    answered = rows.where("call_id IS NOT NULL").select("conv_id", "call_id").distinct()
    open_calls = first.join(answered, ["conv_id", "call_id"], "left_anti").groupBy("conv_id", F.col("call_turn").alias("turn")).agg(F.count("*").alias("n_unanswered"))

    bad = F.filter(
        F.transform("calls", lambda call: F.concat_ws(": ", call["id"], arguments_error(call["name"], call["arguments"], schemas))),
        lambda text: text.contains(": "),
    )
    as_json = F.transform("calls", lambda call: F.struct(
        F.coalesce(F.try_parse_json(call["arguments"]), call["arguments"].cast("variant"), F.parse_json(F.lit("{}"))).alias("arguments"), call["id"].alias("id"), call["name"].alias("name")
    ))
    message = F.to_json(F.struct(
        F.col("text").alias("content"), "role", F.col("call_id").alias("tool_call_id"), F.when(F.size("calls") > 0, as_json).alias("tool_calls")
    ))
    chained = not rows.where((F.size("calls") > 0) & F.col("call_id").isNotNull()).isEmpty()
    places = _behind_chains(first) if chained else first.select("conv_id", "call_id", "call_turn", F.lit(1).alias("call_step"))
    # messages that answer nothing would all meet in one task of the join
    others = rows.where("call_id IS NULL").withColumns({"call_turn": F.lit(None).cast("long"), "call_step": F.lit(None).cast("int")})
    answers = rows.where("call_id IS NOT NULL").join(places, ["conv_id", "call_id"], "left")
    linked = answers.unionByName(others).join(open_calls, ["conv_id", "turn"], "left")
    is_result = F.col("call_turn").isNotNull()
    return linked.select(
        "conv_id", "turn", "role",
        F.greatest("turn", "call_turn").alias("order_turn"),
        F.coalesce("call_step", F.lit(0)).alias("order_step"),
        F.greatest(F.size("calls"), F.lit(0)).alias("n_calls"),
        F.coalesce(bad, F.array().cast("array<string>")).alias("errors"),
        F.coalesce("n_unanswered", F.lit(0)).cast("long").alias("n_unanswered"),
        (F.col("call_id").isNotNull() & ~is_result).alias("orphan"),
        message.alias("message"),
    )
