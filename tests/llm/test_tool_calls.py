import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcellar.llm.json_schema import find_violations
from starcellar.llm.tool_calls import format_chats
from tests.llm.corpora import table, with_conflicting_columns

# All chats in this module are synthetic test data.
TOOLS = {"echo": {"type": "object", "properties": {"text": {"type": "string"}}}}


def make_tool_call(call_id, depends_on=(), name="echo", **arguments):
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id, content="done"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def make_turns(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.string(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def random_graph(seed, size):
    rng = random.Random(seed)
    deps = {
        f"n{node}": [f"n{other}" for other in rng.sample(range(node), min(node, 2))]
        for node in range(size)
    }
    return dict(rng.sample(sorted(deps.items()), size))


GRAPH = random_graph(1, 150)
CHATS = {
    "plain": [
        ("user", f"What does {make_tool_call('u')} mean?"),
        (
            "assistant",
            f"Wait.{make_tool_call('b', text='${a}')}\n{make_tool_call('a', z=[1.50, None], text='é', m={'y': 1, 'x': True})}",
        ),
        ("tool", result("b") + result("a", {"z": 1, "a": "2"})),
    ],
    "graph": [
        (
            "assistant",
            "".join(make_tool_call(node, deps) for node, deps in GRAPH.items()),
        )
    ],
    "cycle": [
        (
            "assistant",
            make_tool_call("after", ["x"])
            + make_tool_call("x", ["y"])
            + make_tool_call("y", ["x"])
            + make_tool_call("me", ["me"])
            + make_tool_call("free"),
        ),
        ("tool", "".join(map(result, ["after", "x", "y", "me", "free"]))),
    ],
    "turns": [
        ("tool", result("a")),
        ("assistant", make_tool_call("a", ["later"])),
        (
            "assistant",
            make_tool_call("later", ["a"])
            + make_tool_call("lost", ["never"])
            + make_tool_call("a"),
        ),
        (
            "tool",
            result("later", 1)
            + result("later", 2)
            + result("other")
            + "<tool_result>oops</tool_result>",
        ),
    ],
    "invalid": [
        (
            "assistant",
            make_tool_call("a", text=1)
            + make_tool_call("b", name="shout")
            + '<tool_call>{"id": "c", "name"',
        ),
        (
            "assistant",
            r'<tool_call>{"id": 7, "name": "echo", "arguments": "{\"text\": \"quoted\"}"}</tool_call>',
        ),
        (
            "assistant",
            '<tool_call>{"id": "d", "name": "echo", "arguments": "{broken"}</tool_call>',
        ),
        ("tool", result("a") + result("b") + result("7") + result("d")),
    ],
    "long": [
        message
        for step in range(1000)
        for message in [
            ("assistant", make_tool_call(step, [step - 1] if step else [])),
            ("tool", result(step, step)),
        ]
    ],
}
EDGE_CASE_ROWS = [
    (None, None, None, None),
    *[(None, None, "assistant", make_tool_call("a"))] * 2,
    *[(None, 1, "tool", result("a"))] * 2,
    (None, 2, "assistant", ""),
    (None, 3, "assistant", "<tool_call>" * 50_000),
]


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        (name, turn, *message)
        for name, chat in CHATS.items()
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(
        with_conflicting_columns(make_turns(spark, rows + EDGE_CASE_ROWS)), TOOLS
    )
    sorted_rows = sorted(
        formatted_df.collect(), key=lambda row: (row.turn or 0, row.step)
    )
    return {
        name: [row for row in sorted_rows if row.conv_id == name]
        for name in [*CHATS, None]
    }


def problems(rows):
    return [(row.call_id, *row.problems) for row in rows]


def test_calls_are_linked_ordered_and_serialized_as_canonical_json(chats):
    user_row, *other_rows = chats["plain"]
    assert json.loads(user_row.json) == {
        "content": CHATS["plain"][0][1],
        "role": "user",
    }
    assert [row.json for row in other_rows] == [
        '{"content":"Wait.","role":"assistant"}',
        '{"arguments":{"m":{"x":true,"y":1},"text":"é","z":[1.5,null]},"depends_on":[],"id":"a","name":"echo",'
        '"result":{"a":"2","z":1}}',
        '{"arguments":{"text":"${a}"},"depends_on":["a"],"id":"b","name":"echo","result":"done"}',
    ]
    assert not any(row.problems for row in chats["plain"])


def test_calls_are_topologically_sorted(chats):
    step_by_id = {row.call_id: row.step for row in chats["graph"]}
    assert sorted(step_by_id.values()) == list(range(1, len(GRAPH) + 1))
    assert all(
        step_by_id[dep] < step_by_id[node]
        for node, deps in GRAPH.items()
        for dep in deps
    )
    assert {tuple(row.problems) for row in chats["graph"]} == {("missing_result",)}


def test_cyclic_dependencies_are_flagged_and_sorted_last(chats):
    assert problems(chats["cycle"]) == [
        ("free",),
        *((name, "cyclic_dependency") for name in ["after", "x", "y", "me"]),
    ]


def test_links_calls_and_results_across_turns(chats):
    assert problems(chats["turns"]) == [
        ("a", "unresolved_dependency", "early_result"),
        ("lost", "unresolved_dependency", "missing_result"),
        ("a", "duplicate_id"),
        ("later",),
        ("later", "duplicate_result"),
        ("other", "unknown_call"),
        (None, "malformed"),
    ]
    assert [
        json.loads(row.json)["result"] for row in chats["long"] if not row.problems
    ] == list(range(1000))


def test_invalid_calls_are_retained_with_validation_errors(chats):
    assert problems(chats["invalid"]) == [
        ("a", "$.text:type"),
        ("b", "unknown_tool"),
        (None, "malformed"),
        ("7",),
        ("d", "$:type"),
    ]
    assert json.loads(chats["invalid"][2].json)["unparsed"] == '{"id": "c", "name"'
    assert json.loads(chats["invalid"][3].json)["arguments"] == {"text": "quoted"}


def test_handles_edge_case_rows_and_empty_input(spark, chats):
    assert [(row.kind, *row.problems) for row in chats[None]] == [
        ("message",),
        ("call",),
        ("call",),
        ("message",),
        ("call", "malformed"),
    ]
    assert chats[None][0].json == '{"content":""}'
    assert format_chats(make_turns(spark, []), {}).collect() == []


def test_reports_json_schema_violations(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 3},
            "s": {"minLength": 2, "maxLength": 3, "pattern": "^a"},
            "e": {"enum": ["x", 1, None]},
            "list": {"maxItems": 2, "items": {"type": "object", "required": ["k"]}},
            "map": {"additionalProperties": {"type": "boolean"}},
        },
    }
    expected = {
        '{"n": 2.0, "s": "aé", "e": 1.0, "list": [{"k": 0}], "map": {"on": true}}': [],
        '{"n": null, "s": 5, "e": null}': [],
        '{"n": 0.5, "other": 1}': ["$:additionalProperties", "$.n:type", "$.n:minimum"],
        '{"n": "2", "e": "1"}': ["$.n:type", "$.e:enum"],
        '{"n": 4, "s": "b"}': ["$.n:maximum", "$.s:pattern", "$.s:minLength"],
        '{"list": [{}, {}, 1]}': [
            "$.n:required",
            "$.list:maxItems",
            "$.list[].k:required",
            "$.list[]:type",
        ],
        '{"n": true, "map": {"on": 1}}': ["$.n:type", "$.map.*:type"],
        "[]": ["$:type"],
    }
    json_df = table(spark, [(text,) for text in expected], text=pa.string())
    assert (
        dict(
            json_df.select(
                "text", find_violations(F.parse_json("text"), schema)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.col("text"), {"oneOf": []})
