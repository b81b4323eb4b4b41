"""Tests for tool call validation and formatting. All chats and tools are synthetic."""

import json
import random

import pytest

from tests.compare import to_records
from tidysheets.llm.tool_calls import format_conversations

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"
)
STOP_SCHEMA = {
    "properties": {"city": {"type": "string"}},
    "required": ["city"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {
    "weather": {
        "properties": {
            "city": {"type": "string"},
            "days": {"type": "integer", "minimum": 1, "maximum": 7},
            "unit": {"enum": ["°C", "°F", None]},
            "hourly": {"type": ["boolean", "null"]},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
    "route": {"properties": {"stops": {"items": STOP_SCHEMA}}},
    "note": {},
    "measure": {
        "properties": {
            "scale": {"enum": [1.0, 2.5, 1e-7, [1e20]]},
            "count": {"type": "integer"},
            "step": {"multipleOf": 0.1},
            "tags": {"uniqueItems": True},
        },
        "minProperties": 1,
        "maxProperties": 4,
    },
}
VALID_ARGUMENTS = '{"city": "Aruvé"}'


def calls(turn, *tool_calls):
    return turn, "assistant", None, list(tool_calls), None


def result(turn, call_id, text="fine"):
    return turn, "tool", text, None, call_id


def make_single_call_chat(arguments, name="weather"):
    return [calls(0, ("a", name, arguments)), result(1, "a")]


def make_ref_arguments(call_id):
    return json.dumps({"on": {"$ref": call_id}})


CHAT_CASES = {
    "": make_single_call_chat('{"city": "x", "days": 7, "unit": "°C", "hourly": null}'),
    " by reference": [
        *make_single_call_chat(VALID_ARGUMENTS),
        calls(2, ("b", "weather", '{"city": {"$ref": "a"}}')),
        result(3, "b"),
    ],
    " with nulls": [
        (None, None, None, None, None),
        (0, "user", "", [], None),
        (1, "assistant", "x" * 10**6, [None], None),
    ],
    " by value": make_single_call_chat(
        '{"scale": 1.0, "count": 1e2, "step": 0.3, "tags": [1, "1", null]}', "measure"
    ),
    " by a nested value": make_single_call_chat('{"scale": [100E+18]}', "measure"),
    "invalid_argument as no multiple": make_single_call_chat(
        '{"step": 0.35}', "measure"
    ),
    "invalid_argument with equal items": make_single_call_chat(
        '{"tags": [100, 1e2]}', "measure"
    ),
    "invalid_argument without members": make_single_call_chat("{}", "measure"),
    "oversized_number by its exponent": make_single_call_chat('{"n": 1e400}', "note"),
    "oversized_number by a huge exponent": make_single_call_chat(
        '{"n": [1e-99999999999]}', "note"
    ),
    "oversized_number by its digits": make_single_call_chat(
        f'{{"n": {"7" * 40}}}', "note"
    ),
    "unknown_tool": make_single_call_chat("{}", "horoscope"),
    "unknown_tool without a name": make_single_call_chat("{}", None),
    "malformed_arguments": make_single_call_chat('{"city": '),
    "malformed_arguments with a tail": make_single_call_chat(VALID_ARGUMENTS + ","),
    "malformed_arguments with a second value": make_single_call_chat(
        VALID_ARGUMENTS + ', "x"]'
    ),
    "malformed_arguments as a list": make_single_call_chat("[1]"),
    "malformed_arguments as null": make_single_call_chat(None),
    "missing_argument": make_single_call_chat("{}"),
    "unexpected_argument": make_single_call_chat('{"city": "x", "mood": 1}'),
    "invalid_argument by type": make_single_call_chat('{"city": 5}'),
    "invalid_argument as null": make_single_call_chat('{"city": null}'),
    "invalid_argument as a fraction": make_single_call_chat(
        '{"city": "x", "days": 1.5}'
    ),
    "invalid_argument by range": make_single_call_chat('{"city": "x", "days": 8}'),
    "invalid_argument by list": make_single_call_chat('{"city": "x", "unit": "K"}'),
    " with a nested reference": [
        *make_single_call_chat(VALID_ARGUMENTS),
        calls(2, ("b", "route", '{"stops": [{"city": {"$ref": "a"}}]}')),
        result(3, "b"),
    ],
    "missing_argument when nested": make_single_call_chat(
        '{"stops": [{"city": "x"}, {}]}', "route"
    ),
    "unexpected_argument when nested": make_single_call_chat(
        '{"stops": [{"city": "x", "mood": 1}]}', "route"
    ),
    "invalid_argument when nested": make_single_call_chat(
        '{"stops": [{"city": "x"}, {"city": 5}]}', "route"
    ),
    "unresolved_reference when nested": make_single_call_chat(
        '{"stops": [{"$ref": "nothing"}]}', "route"
    ),
    "missing_id": [calls(0, (None, "note", "{}"))],
    "duplicate_id": [
        *make_single_call_chat(VALID_ARGUMENTS),
        calls(2, ("a", "note", "{}")),
    ],
    "missing_result": make_single_call_chat(VALID_ARGUMENTS)[:1],
    "conflicting_results": [
        *make_single_call_chat(VALID_ARGUMENTS),
        result(2, "a", "other"),
    ],
    "result_before_call": [result(0, "a"), calls(1, ("a", "note", "{}"))],
    "orphan_result": [result(0, "a")],
    "unresolved_reference": make_single_call_chat(
        make_ref_arguments("nothing"), "note"
    ),
    "unresolved_reference ahead": [
        *make_single_call_chat(make_ref_arguments("b"), "note"),
        calls(2, ("b", "note", "{}")),
        result(3, "b"),
    ],
    "circular_reference": [
        calls(
            0,
            ("a", "note", make_ref_arguments("b")),
            ("b", "note", make_ref_arguments("a")),
        ),
        result(1, "a"),
        result(2, "b"),
    ],
}


def messages(spark, chats):
    rows = [(conv_id, *message) for conv_id, chat in chats for message in chat]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "'extra' AS calls", "'extra' AS step", "1 AS part"
    )


@pytest.fixture(scope="module")
def formatted(spark) -> dict[str, dict]:
    rows = to_records(
        format_conversations(
            messages(spark, enumerate(CHAT_CASES.values())), TOOL_SCHEMAS
        )
    )
    assert len(rows) == len(CHAT_CASES)
    return {list(CHAT_CASES)[row["conv_id"]]: row for row in rows}


@pytest.mark.parametrize("name", CHAT_CASES)
def test_reports_problems_and_always_emits_canonical_json(formatted, name):
    row = formatted[name]
    problem = name.partition(" ")[0]
    assert (row["problems"], row["valid"]) == (
        [problem] if problem else [],
        not problem,
    )
    record = json.loads(row["record"])
    assert row["record"] == json.dumps(
        record, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert len(record["messages"]) == row["n_messages"]


def test_sorts_calls_and_results_in_dependency_order(spark):
    chat = [
        (9, "assistant", 'Take a "coat".', None, None),
        result(2, "c", "third"),
        calls(
            1,
            ("c", "note", make_ref_arguments("b")),
            ("b", "note", make_ref_arguments("a")),
            ("a", "weather", '{ "days": 2.0, "city": "é" }'),
        ),
        result(4, "a", "first"),
        result(3, "b", "second"),
        (0, "user", "Weather?", None, None),
    ]
    formatted_df = format_conversations(
        messages(spark, [(None, chat * 2)]), TOOL_SCHEMAS
    )
    (row,) = to_records(formatted_df)
    assert (row["conv_id"], row["n_calls"], row["valid"]) == (None, 3, True)
    assert row["record"] == (
        '{"messages":[{"content":"Weather?","role":"user"},{"role":"assistant","tool_calls":['
        '{"arguments":{"city":"é","days":2},"id":"a","name":"weather"},'
        '{"arguments":{"on":{"$ref":"a"}},"id":"b","name":"note"},'
        '{"arguments":{"on":{"$ref":"b"}},"id":"c","name":"note"}]},'
        '{"content":"first","name":"weather","role":"tool","tool_call_id":"a"},'
        '{"content":"second","name":"note","role":"tool","tool_call_id":"b"},'
        '{"content":"third","name":"note","role":"tool","tool_call_id":"c"},'
        '{"content":"Take a \\"coat\\".","role":"assistant"}]}'
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Python" not in plan


def test_normalizes_numbers_and_preserves_strings(spark):
    variants_by_canonical = {
        "100": ["1e2", "100.00", "0.1E+3"],
        "-0.012": ["-12e-3"],
        "12.5": ["1.25e1"],
        "0": ["-0e999"],
    }
    cases = [
        (canonical, literal)
        for canonical, variants in variants_by_canonical.items()
        for literal in [canonical, *variants]
    ]
    chats = [
        make_single_call_chat(
            f'{{"a": true, "n": {literal}, "s": "\\"1e2", "scale": 1e-7}}', "measure"
        )
        for _, literal in cases
    ]
    for row in to_records(
        format_conversations(messages(spark, enumerate(chats)), TOOL_SCHEMAS)
    ):
        assert (
            f'{{"a":true,"n":{cases[row["conv_id"]][0]},"s":"\\"1e2","scale":0.0000001}}'
            in row["record"]
        )
        assert row["valid"]


def test_emits_one_record_per_conversation_and_parts_concatenate_to_it(spark):
    long_chat = [
        (turn // 50 * 10**6, "user", str(turn), None, None) for turn in range(150)
    ] + make_single_call_chat(VALID_ARGUMENTS)[:1]
    short_chat = [
        (1023, "user", "Why?", None, None),
        (1024, "assistant", "Because.", None, None),
    ]
    messages_df = messages(spark, [(None, long_chat), (2, short_chat)])
    unsplit_rows = {
        row["conv_id"]: row
        for row in to_records(format_conversations(messages_df, TOOL_SCHEMAS))
    }
    assert sorted(
        (row["n_parts"], row["n_messages"]) for row in unsplit_rows.values()
    ) == [(1, 2), (1, 151)]

    *parts, short_row = to_records(
        format_conversations(messages_df, TOOL_SCHEMAS, part_bytes=400).orderBy(
            "conv_id", "part"
        )
    )
    assert (
        short_row == unsplit_rows[2]
        and "".join(row["record"] for row in parts) == unsplit_rows[None]["record"]
    )
    assert {(row["n_parts"], row["n_messages"], row["valid"]) for row in parts} == {
        (len(parts), 151, False)
    }
    assert max(len(row["record"]) for row in parts) < 600


def test_sorts_long_dependency_chain_in_one_message(spark):
    chain = [
        (str(n), "note", make_ref_arguments(str(n - 1)) if n else "{}")
        for n in range(1500)
    ]
    (row,) = to_records(
        format_conversations(
            messages(spark, [(1, [calls(0, *chain[::-1])])]), TOOL_SCHEMAS
        )
    )
    assert [
        call["id"] for call in json.loads(row["record"])["messages"][0]["tool_calls"]
    ] == [n for n, *_ in chain]


def reference_link_calls(chat: list[tuple]) -> tuple[list[dict], list[str]]:
    """Return the expected messages and problems for a chat sorted by turn that has only well-formed `note` calls."""
    output_messages = []
    problems = set()
    first_call_turns = {}
    for turn, *_, tool_calls, _ in chat:
        for call_id, *_ in tool_calls or ():
            first_call_turns.setdefault(call_id, turn)

    def append_result(call_id: str, **name) -> int:
        (turn, text), *conflicts = [
            (turn, text)
            for turn, _, text, _, tool_call_id in chat
            if tool_call_id == call_id
        ]
        output_messages.append(
            {"content": text, "role": "tool", "tool_call_id": call_id} | name
        )
        problems.update(["conflicting_results"] * len(conflicts))
        return turn

    for turn, role, _, tool_calls, tool_call_id in chat:
        if tool_call_id:
            if tool_call_id not in first_call_turns and not any(
                message.get("tool_call_id") == tool_call_id
                for message in output_messages
            ):
                append_result(tool_call_id)
                problems.add("orphan_result")
            continue
        pending, ordered = {
            call_id: json.loads(arguments) for call_id, _, arguments in tool_calls
        }, []
        dependencies = {
            call_id: {item["$ref"] for item in arguments["on"]}
            for call_id, arguments in pending.items()
        }
        while ready := [
            call_id for call_id in pending if not dependencies[call_id] & pending.keys()
        ]:
            ordered += [(call_id, pending.pop(call_id)) for call_id in ready]
        problems.update(["circular_reference"] * len(pending))
        ordered += pending.items()
        output_messages.append(
            {
                "role": role,
                "tool_calls": [
                    {"arguments": args, "id": call_id, "name": "note"}
                    for call_id, args in ordered
                ],
            }
        )
        for call_id, _ in ordered:
            problems.update(
                "unresolved_reference"
                for ref_id in dependencies[call_id]
                if first_call_turns.get(ref_id, turn + 1) > turn
            )
            if first_call_turns[call_id] != turn:
                problems.add("duplicate_id")
            elif all(message[4] != call_id for message in chat):
                problems.add("missing_result")
            elif append_result(call_id, name="note") < turn:
                problems.add("result_before_call")
    return output_messages, sorted(problems)


def test_random_chats_match_reference_implementation(spark):
    rng = random.Random(3)

    def random_message(turn: int) -> tuple:
        if rng.random() < 0.6:
            return result(turn, rng.choice("abcde"), f"text {turn}")
        arguments = (
            {
                "on": [
                    {"$ref": ref_id} for ref_id in rng.sample("abcde", rng.randrange(3))
                ]
            }
            for _ in range(4)
        )
        ids = rng.sample("abcde", rng.randint(1, 4))
        return calls(
            turn,
            *(
                (call_id, "note", json.dumps(args))
                for call_id, args in zip(ids, arguments)
            ),
        )

    chats = [
        [random_message(turn) for turn in range(rng.randint(1, 7))] for _ in range(300)
    ]
    rows = to_records(
        format_conversations(messages(spark, enumerate(chats)), TOOL_SCHEMAS).orderBy(
            "conv_id"
        )
    )
    for row, chat in zip(rows, chats, strict=True):
        assert (
            json.loads(row["record"])["messages"],
            row["problems"],
        ) == reference_link_calls(chat)


@pytest.mark.parametrize(
    "schema",
    [{"patternProperties": {"^x": {}}}, {"items": [{}]}, {"items": {"if": {}}}],
)
def test_rejects_schema_that_cannot_be_fully_validated(spark, schema):
    with pytest.raises(ValueError, match="cannot be checked"):
        format_conversations(messages(spark, []), {"tool": schema})


def test_empty_input_returns_no_records(spark):
    assert format_conversations(messages(spark, []), {}).collect() == []
