"""Tool-call linking on chats made up for these tests."""

import json
import random

from rentwise.llm.tool_calls import linked_messages

SCHEMAS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "now": {}}
TYPE = "conv_id long, turn long, role string, text string, calls array<struct<id: string, name: string, arguments: string>>, call_id string, message string"


def linked(spark, rows):
    return linked_messages(spark.createDataFrame([(*row, "x") for row in rows], TYPE), SCHEMAS)


def test_results_follow_their_calls(spark):
    rows = [
        (1, 0, "user", "hi", [], None),
        (1, 1, "tool", "early", None, "a"),
        (1, 2, "assistant", None, [("a", "search", '{"query": "x", "limit": 3}'), ("b", "now", "{}")], None),
        (1, 3, "assistant", "done", [], None),
        (2, 5, "tool", "of nobody", [], "a"),
        (None, 1, "tool", "x", [], "a"),
        (2, None, None, None, None, None),
    ]
    found = linked(spark, rows + rows[:1]).orderBy("conv_id", "order_turn", "order_step", "turn").collect()
    assert len(found) == 8
    chat = [r for r in found if r.conv_id == 1]
    assert [r.role for r in chat] == ["user", "user", "assistant", "tool", "assistant"]
    assert [r.n_unanswered for r in chat] == [0, 0, 1, 0, 0] and chat[2].n_calls == 2 and chat[2].errors == []
    assert chat[2].message == '{"role":"assistant","tool_calls":[{"arguments":{"limit":3,"query":"x"},"id":"a","name":"search"},{"arguments":{},"id":"b","name":"now"}]}'
    assert json.loads(chat[3].message) == {"content": "early", "role": "tool", "tool_call_id": "a"}
    assert [r.orphan for r in found if r.conv_id != 1 and r.role == "tool"] == [True, True]


def test_chained_calls_are_in_topological_order(spark):
    # made-up chats: each message may answer any other's call and make calls itself; turns are shuffled
    dice = random.Random(5)
    rows, callers = [], {}
    for chat in range(12):
        turns = dice.sample(range(100), 25)
        for i, turn in enumerate(turns):
            caller = max(0, i - dice.choice((1, 1, 1, 3))) if i and dice.random() < 0.9 else None
            callers[chat, turn] = None if caller is None else turns[caller]
            rows.append((chat, turn, "tool", "", [(f"c{i}", "now", "{}")], None if caller is None else f"c{caller}"))
    dice.shuffle(rows)
    found = linked(spark, rows).orderBy("conv_id", "order_turn", "order_step", "turn").collect()
    place = {(r.conv_id, r.turn): i for i, r in enumerate(found)}
    assert len(place) == len(rows) and max(r.order_step for r in found) > 8
    for r in found:
        steps, latest, at = 0, r.turn, callers[r.conv_id, r.turn]
        assert at is None or place[r.conv_id, at] < place[r.conv_id, r.turn]
        while at is not None:
            steps, latest, at = steps + 1, max(latest, at), callers[r.conv_id, at]
        assert (r.order_step, r.order_turn) == (steps, latest)


def test_circles_and_calls_of_orphans(spark):
    # made-up chats: two results answer each other's calls, one answers its own, and one answers nobody's
    call = lambda name: [(name, "now", "{}")]
    rows = [(1, 1, "tool", "", call("a"), "b"), (1, 2, "tool", "", call("b"), "a"), (2, 1, "tool", "", call("a"), "a"), (3, 4, "tool", "", call("a"), "x"), (3, 2, "tool", "", [], "a")]
    found = linked(spark, rows).orderBy("conv_id", "order_turn", "order_step", "turn").collect()
    assert [(r.conv_id, r.turn, r.order_turn, r.order_step, r.orphan) for r in found] == [
        (1, 1, 2, 1, False), (1, 2, 2, 1, False), (2, 1, 1, 1, False), (3, 4, 4, 0, True), (3, 2, 4, 1, False)
    ]


def test_arguments_are_checked(spark):
    cases = {
        '{"query": "x"}': None,
        '{"query": "x", "limit": null}': None,
        '{"query": 3}': "wrong type: query",
        '{"query": "x", "limit": 1.5}': "wrong type: limit",
        '{"limit": 1}': "missing field: query",
        '{"query": "x", "page": 1}': "unknown field",
        "[1]": "not a JSON object",
        "{broken": "not a JSON object",
        None: "not a JSON object",
    }
    calls = [(f"c{i}", "search", text) for i, text in enumerate(cases)] + [("z", "other", "{}"), ("n", "now", "{}")]
    row = linked(spark, [(1, 1, "assistant", "", calls, None)]).first()
    expected = [f"c{i}: {what}" for i, what in enumerate(cases.values()) if what] + ["z: unknown tool"]
    assert row.errors == expected and row.n_unanswered == len(calls)


def test_invalid_and_long_arguments_survive(spark):
    # made-up arguments: the first are cut off, the second hold a long text
    texts = ['{"query": "cut o', json.dumps({"query": "ä b " * 50_000}), None]
    row = linked(spark, [(1, 1, "assistant", "", [(str(i), "search", text) for i, text in enumerate(texts)], None)]).first()
    written = [call["arguments"] for call in json.loads(row.message)["tool_calls"]]
    assert written == [texts[0], json.loads(texts[1]), {}]
    assert row.errors == ["0: not a JSON object", "2: not a JSON object"]


def test_empty_table(spark):
    assert linked(spark, []).collect() == []
