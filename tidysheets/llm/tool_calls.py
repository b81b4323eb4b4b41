"""Format tool-use conversations: join calls to results, sort and validate them, and serialize to canonical JSON.

Everything runs in the JVM. The input has one row per message:

    conv_id, turn, role, text
    tool_calls      array<struct<id, name, arguments>>, with the arguments as a JSON string
    tool_call_id    set on messages whose text is the result of that call

A `{"$ref": "<id>"}` value anywhere in the arguments references the result of another call, which must come first.
Canonical JSON has sorted keys, no whitespace and plain decimal numbers, so equal conversations serialize to identical
bytes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidysheets.llm.canonical_json import once, parse_json_strict, with_exact_numbers
from tidysheets.llm.frames import persist_table
from tidysheets.llm.json_schemas import (
    VIOLATION_FLAGS,
    extract_references,
    find_violations,
)
from tidysheets.operators.combining import aggregate, join_lookup
from tidysheets.operators.ordering import with_segments

# Approximate size limit for one output row of a conversation, and the per-message overhead added to the text size.
PART_BYTES = 16 * 2**20
MESSAGE_BYTES = 64

UNRESOLVED_LEVEL = 2**30

CALL_KEY = ["conv_id", "call_id"]
MESSAGE_KEY = ["conv_id", "turn", "message_hash"]
CALL_POSITION_EXPR = "struct(turn, message_hash, position)"

_BODY_EXPR = "array_join(array_sort(collect_list(struct(turn, message_hash, step, message))).message, ',') AS body"
_SUMMARY_EXPRS = (
    "count(message) AS n_messages",
    "count_if(step > 0) AS n_calls",
    "array_sort(array_distinct(flatten(collect_set(problems)))) AS problems",
)


def link_tool_calls(messages: DataFrame, tools: Mapping[str, dict]) -> DataFrame:
    """Return one canonical JSON row per message, with each tool result placed after the message that made the call.

    `tools` maps each tool name to the JSON Schema of its arguments, which are validated recursively. See
    `json_schemas.find_violations` for the supported keywords.

    The sort key is `conv_id`, `turn`, `message_hash` and `step`. A message is step 0. Its calls, and the results that
    follow it, are in topological order: by dependency depth, then by input order. `problems` lists validation errors.
    `message` is populated regardless of errors, and is null only for a call without a result. The error codes are:

    - `unknown_tool`, `malformed_arguments`, `missing_argument`, `unexpected_argument`, `invalid_argument`;
    - `oversized_number` (over 38 digits in plain decimal); these arguments, like malformed ones, are kept as strings;
    - `missing_id`, `duplicate_id` (the first call with that id in the conversation gets the result);
    - `missing_result`, `conflicting_results` (the earliest is used), `result_before_call`, `orphan_result`;
    - `unresolved_reference` (to an unknown call or a later message), `circular_reference` (these calls sort last).

    Exact duplicate rows are dropped. A null role or text is omitted from the JSON. Null conversation ids and turns are
    treated as regular values and sort first. Distinct messages on the same turn are all kept, ordered by hash. Calls
    on a tool result message are ignored, as are any extra columns.
    """
    return _link_results(persist_table(_prepare_messages(messages, tools)))


def format_conversations(
    messages: DataFrame, tools: Mapping[str, dict], part_bytes: int = PART_BYTES
) -> DataFrame:
    """Serialize each conversation to a canonical JSON `record`, with `n_messages`, `n_calls`, `problems` and `valid`.

    Records larger than about `part_bytes` are split into `n_parts` rows, so that no task collects an entire oversized
    conversation. Concatenating the rows in `part` order gives the exact record, and each row carries the counts and
    problems of the whole conversation. See `link_tool_calls` for the ordering and validation rules.
    """
    prepared = persist_table(_prepare_messages(messages, tools))
    size_expr = f"sum({MESSAGE_BYTES}L + octet_length(coalesce(message, result_text, ''))) AS size"
    large_ids = persist_table(
        aggregate(prepared, ["conv_id"], size_expr)
        .filter(f"size > {part_bytes:d}")
        .drop("size")
    )
    if large_ids.isEmpty():
        parts = _build_whole_records(_link_results(prepared))
    else:
        small, large = (
            _link_results(join_lookup(prepared, large_ids, ["conv_id"], how))
            for how in ("left_anti", "left_semi")
        )
        parts = _build_whole_records(small).unionByName(
            _build_split_records(large, part_bytes)
        )
    record_expr = """concat(if(part = 0, '{"messages":[', ','), body, if(part = n_parts - 1, ']}', '')) AS record"""
    return parts.selectExpr(
        "conv_id",
        "part",
        "n_parts",
        record_expr,
        "n_messages",
        "n_calls",
        "problems",
        "size(problems) = 0 AS valid",
    )


def _link_results(prepared: DataFrame) -> DataFrame:
    calls = prepared.selectExpr(*MESSAGE_KEY, "posexplode(calls) AS (position, call)")
    calls = calls.withColumn("call_id", F.col("call.id"))
    first_calls = aggregate(
        calls.filter("call_id IS NOT NULL"),
        CALL_KEY,
        f"min({CALL_POSITION_EXPR}) AS first",
    )

    dependencies = calls.selectExpr(
        *MESSAGE_KEY, "position", "explode(call.needs) AS call_id"
    )
    unresolved = join_lookup(dependencies, first_calls, CALL_KEY, "left")
    unresolved = unresolved.filter(
        "first IS NULL OR struct(first.turn) > struct(turn)"
    ).select(*MESSAGE_KEY, "position")
    unresolved = unresolved.distinct().withColumn("unresolved", F.lit(True))
    calls = join_lookup(
        join_lookup(calls, first_calls, CALL_KEY, "left"),
        unresolved,
        [*MESSAGE_KEY, "position"],
        "left",
    )

    # Give calls that must not match a result (missing or duplicate id) a unique join key. Both sides then have one row
    # per key, which avoids skew and keeps each partition's hash table no larger than the partition.
    calls = calls.selectExpr("*", f"first <=> {CALL_POSITION_EXPR} AS owns").selectExpr(
        "*",
        f"struct(conv_id, call_id, if(owns, NULL, {CALL_POSITION_EXPR}) AS apart) AS key",
    )
    join_key = F.expr("struct(conv_id, tool_call_id, NULL)").cast(
        calls.schema["key"].dataType
    )
    responses = prepared.filter("tool_call_id IS NOT NULL").withColumn("key", join_key)
    results = aggregate(
        responses,
        ["key"],
        "min(struct(turn, result_text AS text)) AS result",
        "count(*) AS results",
    )
    joined = calls.join(results.hint("shuffle_hash"), "key", "full")

    link_problems = _problems_expr(
        missing_id="key.call_id IS NULL",
        duplicate_id="call_id IS NOT NULL AND NOT owns",
        missing_result="owns AND result IS NULL",
        conflicting_results="owns AND results > 1",
        result_before_call="owns AND result.turn < turn",
        unresolved_reference="unresolved",
    )
    orphan_problems = _problems_expr(
        conflicting_results="results > 1", orphan_result="true"
    )
    result_json = "to_json(struct(result.text AS content, call.name, 'tool' AS role, key.call_id AS tool_call_id))"
    result_rows = joined.selectExpr(
        "key.conv_id",
        "if(call IS NULL, result.turn, turn) AS turn",
        "coalesce(message_hash, xxhash64(key.call_id)) AS message_hash",
        "coalesce(position + 1, 0) AS step",
        f"if(result IS NULL, NULL, {result_json}) AS message",
        f"if(call IS NULL, {orphan_problems}, concat(call.problems, {link_problems})) AS problems",
    )
    message_rows = prepared.filter("tool_call_id IS NULL").selectExpr(
        *MESSAGE_KEY,
        "0 AS step",
        "message",
        "CAST(array() AS ARRAY<STRING>) AS problems",
    )
    return message_rows.unionByName(result_rows)


def _build_whole_records(rows: DataFrame) -> DataFrame:
    return aggregate(
        rows, ["conv_id"], "0L AS part", "1L AS n_parts", _BODY_EXPR, *_SUMMARY_EXPRS
    )


def _build_split_records(rows: DataFrame, part_bytes: int) -> DataFrame:
    rows = persist_table(
        with_segments(rows, ["conv_id"], ["turn", "message_hash", "step"])
    )
    part_keys = ["segment", "run"]
    running_bytes = "sum(octet_length(message)) OVER (PARTITION BY conv_id, segment ORDER BY turn, message_hash, step)"
    chunked = rows.filter("message IS NOT NULL").selectExpr(
        "*", f"{running_bytes} DIV {part_bytes:d} AS run"
    )
    bodies = persist_table(aggregate(chunked, ["conv_id", *part_keys], _BODY_EXPR))
    part_numbers = bodies.drop("body").selectExpr(
        "*",
        "row_number() OVER (PARTITION BY conv_id ORDER BY segment, run) - 1L AS part",
        "count(*) OVER (PARTITION BY conv_id) AS n_parts",
    )
    parts = join_lookup(bodies, part_numbers, ["conv_id", *part_keys]).drop(*part_keys)
    return join_lookup(
        parts, aggregate(rows, ["conv_id"], *_SUMMARY_EXPRS), ["conv_id"]
    )


def _problems_expr(**conditions: str) -> str:
    return f"array_compact(array({', '.join(f'if({cond}, {name!r}, NULL)' for name, cond in conditions.items())}))"


def _prepare_messages(messages: DataFrame, tools: Mapping[str, dict]) -> DataFrame:
    """Deduplicate messages and derive each one's JSON and sorted, validated `calls`, or `result_text` for a result.

    Callers persist the output once, so the joins that follow read only the narrow columns they need.
    """
    deduplicated = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    ).distinct()
    raw_calls = F.when(F.col("tool_call_id").isNull(), F.col("tool_calls"))
    calls_expr = "if(size(calls) > 0, transform(calls, call -> struct(call.arguments, call.id, call.name)), NULL)"
    return deduplicated.withColumn(
        "calls", _sort_calls_by_dependency(_validate_calls(raw_calls, tools))
    ).selectExpr(
        "conv_id",
        "turn",
        "xxhash64(to_json(struct(role, text, tool_calls, tool_call_id))) AS message_hash",
        "tool_call_id",
        "if(tool_call_id IS NULL, NULL, text) AS result_text",
        f"if(tool_call_id IS NULL, to_json(struct(text AS content, role, {calls_expr} AS tool_calls)), NULL) AS message",
        "transform(calls, call -> struct(call.id, call.name, call.needs, call.problems)) AS calls",
    )


def _validate_calls(calls: Column, tools: Mapping[str, dict]) -> Column:
    """Return each call with its parsed `arguments`, referenced call ids (`needs`) and validation `problems`."""

    def parse(call: Column, position: Column) -> Column:
        def to_struct(variant: Column) -> Column:
            parsed = with_exact_numbers(variant, call["arguments"]).alias("parsed")
            return F.struct(
                position.alias("position"),
                call.alias("call"),
                parsed,
                variant.isNotNull().alias("is_json"),
            )

        return once(parse_json_strict(call["arguments"]), to_struct)

    def validate(parsed_call: Column) -> Column:
        call = parsed_call["call"]
        parsed = parsed_call["parsed"]
        is_object = parsed.try_cast("map<string, variant>").isNotNull()
        return F.struct(
            parsed_call["position"].alias("position"),
            call["id"].alias("id"),
            call["name"].alias("name"),
            # Preserve unparseable arguments as a JSON string.
            F.coalesce(parsed, call["arguments"].cast("variant")).alias("arguments"),
            extract_references(parsed).alias("needs"),
            is_object.alias("is_object"),
            (parsed_call["is_json"] & parsed.isNull()).alias("is_oversized"),
            find_violations(F.when(is_object, parsed), call["name"], tools).alias(
                "broken"
            ),
        )

    def add_problems(call: Column) -> Column:
        problems = {
            "unknown_tool": ~call["name"].isin(list(tools)).eqNullSafe(True),
            "malformed_arguments": ~call["is_object"] & ~call["is_oversized"],
            "oversized_number": call["is_oversized"],
            **{f"{flag}_argument": call["broken"][flag] for flag in VIOLATION_FLAGS},
        }
        return F.struct(
            *(
                call[name].alias(name)
                for name in ("position", "id", "name", "arguments", "needs")
            ),
            F.array_compact(
                F.array(*(F.when(cond, name) for name, cond in problems.items()))
            ).alias("problems"),
        )

    return F.transform(
        F.transform(
            F.transform(F.coalesce(F.array_compact(calls), F.array()), parse), validate
        ),
        add_problems,
    )


def _sort_calls_by_dependency(calls: Column) -> Column:
    """Topologically sort a message's calls by level: 0 without dependencies, else the highest dependency level plus 1.

    Each pass resolves at least one more level, in time linear in the number of calls and references. Calls that remain
    unresolved are part of a cycle or depend on one.
    """

    def find_dependencies(validated_calls: Column) -> Column:
        def resolve_indices(call: Column) -> Column:
            indices = F.transform(
                call["needs"],
                lambda ref: F.array_position(validated_calls["id"], ref).cast("int")
                - 1,
            )
            return F.array_remove(indices, -1)

        return F.transform(validated_calls, resolve_indices)

    def compute_levels(dependencies: Column) -> Column:
        def update_levels(levels: Column, _: Column) -> Column:
            def compute_level(indices: Column) -> Column:
                max_level = F.aggregate(
                    indices,
                    F.lit(-1),
                    lambda acc, index: F.greatest(acc, levels[index]),
                )
                return F.least(max_level + 1, F.lit(UNRESOLVED_LEVEL))

            return F.transform(dependencies, compute_level)

        return F.aggregate(
            dependencies,
            F.array_repeat(F.lit(UNRESOLVED_LEVEL), F.size(dependencies)),
            update_levels,
        )

    def sort_by_level(validated_calls: Column) -> Column:
        def get_call(entry: Column) -> Column:
            call = validated_calls[entry["place"]]
            flagged = call.withField(
                "problems", F.array_append(call["problems"], "circular_reference")
            )
            return F.when(entry["level"] == UNRESOLVED_LEVEL, flagged).otherwise(call)

        levels = once(find_dependencies(validated_calls), compute_levels)
        entries = F.transform(
            levels,
            lambda level, index: F.struct(level.alias("level"), index.alias("place")),
        )
        return F.transform(F.sort_array(entries), get_call)

    return once(calls, sort_by_level)
