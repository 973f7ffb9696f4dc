"""Convert chat messages with tool calls into validated, canonical JSON transcripts using Spark SQL.

Messages have a `conv_id`, `turn`, `role` and `text`. A message may contain `tool_calls`, an array of `id`, `name` and
JSON `arguments`, or be the result of the call identified by its `tool_call_id`. Arguments reference another call's
result as `${call_id}`.

Calls and results are hash-joined by id within a conversation. A call can only depend on results from earlier turns or
its own message, so turn order is already topological and only the calls within a message need sorting.
No stage holds a whole conversation in memory: long ones are numbered across tasks and split into parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.sql import exprs, evaluate_once, quoted
from tidemark.joins import skew_join
from tidemark.llm.json_schema import parse_schema, validation_errors
from tidemark.operators.ordering import first_per_key, with_row_number_per_key
from tidemark.session import materialize_as_table, configure_session

TURNS_PER_PART = 1000

_MESSAGE_COLUMN_TYPES = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_REFERENCE_PATTERN = quoted(r"\$\{([\w.:-]+)\}")

# Plain decimals of up to 38 digits are parsed exactly. Others become doubles and must round-trip to the same digits.
_JSON_STRING_PATTERN = quoted(r'"(?:[^"\\]++|\\.)*+"')
_WIDE_NUMBER_PATTERN = quoted(
    r"(?<![\d.])(?:\d[\d.]*+[eE][+-]?\d++|(?:\d\.?){39}[\d.]*+)"
)
_SIGNIFICANT_DIGITS_SQL = "btrim(replace(substring_index(upper({}), 'E', 1), '.'), '0')"
_LOSES_PRECISION = f"""arguments RLIKE {_WIDE_NUMBER_PATTERN} AND exists(
    regexp_extract_all(regexp_replace(arguments, {_JSON_STRING_PATTERN}, ''), {_WIDE_NUMBER_PATTERN}, 0),
    number -> {_SIGNIFICANT_DIGITS_SQL.format("number")} != {_SIGNIFICANT_DIGITS_SQL.format("string(double(number))")})"""

# A call's level is its deepest parent's level plus one. It stays null for calls in or downstream of a cycle.
_NEXT_LEVELS_SQL = """transform(parents, own -> IF(
    exists(own, parent -> known.levels[parent] IS NULL), NULL,
    aggregate(own, 0, (level, parent) -> greatest(level, known.levels[parent] + 1))))"""
_DEPENDENCY_LEVELS_SQL = f"""aggregate(
    parents, struct(transform(parents, own -> int(NULL)) AS levels, true AS moved),
    (known, step) -> IF(
        known.moved,
        transform(array({_NEXT_LEVELS_SQL}), next -> struct(next AS levels, next != known.levels AS moved))[0],
        known)).levels"""


def _prepare_messages(df: DataFrame) -> DataFrame:
    """Normalize the schema and add a `message` key that sorts by conversation and turn. Only duplicates share a key."""
    source_exprs = {
        name: name if name in df.columns else "NULL" for name in _MESSAGE_COLUMN_TYPES
    }
    if "tool_calls" in df.columns:
        source_exprs["tool_calls"] = (
            "transform(tool_calls, call -> (call.id, call.name, call.arguments))"
        )
    content_hash_sql = "xxhash64(to_json(struct(role, text, tool_calls, tool_call_id)))"
    return (
        df.selectExpr(
            *(
                f"CAST({source_exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in _MESSAGE_COLUMN_TYPES.items()
            )
        )
        .selectExpr(
            "*",
            f"struct(conv_id, turn IS NULL AS unplaced, turn, {content_hash_sql} AS content) AS message",
        )
        .selectExpr("*", "coalesce(array_size(tool_calls), 0) > 0 AS is_caller")
    )


def _explode_tool_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its index (`place`), dependency `level` and cross-message references (`awaits`)."""
    references_sql = f"transform(tool_calls, call -> coalesce(regexp_extract_all(call.arguments, {_REFERENCE_PATTERN}), array()))"
    parents_sql = "transform(needs, own -> array_remove(transform(own, id -> int(array_position(ids, id)) - 1), -1))"
    calls_sql = """transform(tool_calls, (call, at) -> struct(at AS place, call.id AS id, call.name AS name,
        call.arguments AS arguments, levels[at] AS level, array_except(needs[at], ids) AS awaits,
        IF(at = 0, text, NULL) AS text))"""
    return (
        messages.filter("is_caller")
        .distinct()
        .selectExpr(
            "*",
            evaluate_once(f"struct({references_sql} AS needs, tool_calls.id AS ids)"),
        )
        .selectExpr("*", evaluate_once(f"struct({parents_sql} AS parents)"))
        .selectExpr("*", evaluate_once(f"struct({_DEPENDENCY_LEVELS_SQL} AS levels)"))
        .selectExpr("message", "role", f"inline({calls_sql})")
    )


def _links(messages: DataFrame) -> DataFrame:
    """Join the first call to the first result for each id. Both sides are deduplicated, so the join has no key skew."""
    calls = (
        messages.selectExpr("message", "posexplode(tool_calls.id) AS (place, id)")
        .filter("id IS NOT NULL")
        .selectExpr("struct(message.conv_id, id) AS link", "message", "place")
    )
    results = messages.filter("tool_call_id IS NOT NULL AND NOT is_caller").selectExpr(
        "struct(conv_id, tool_call_id AS id) AS link",
        "message AS reply",
        "text AS result",
    )
    first_calls = first_per_key(calls, ["link"], "message, place")
    return first_per_key(results, ["link"], "reply").join(
        first_calls.hint("shuffle_hash"), "link"
    )


def _validate_tool_calls(
    calls: DataFrame, links: DataFrame, tools: DataFrame
) -> DataFrame:
    """Add each call's `result`, canonical JSON and validation errors (`problems`)."""
    dependencies = calls.selectExpr(
        "message", "place", "explode(awaits) AS id"
    ).selectExpr("message", "place", "struct(message.conv_id, id) AS link")
    unresolved = (
        skew_join(
            dependencies,
            links.selectExpr("link", "greatest(message.turn, reply.turn) AS ready"),
            "link",
            "left",
        )
        .filter("(ready < message.turn) IS NOT TRUE")
        .selectExpr("message", "place", "true AS is_unresolved")
        .distinct()
    )
    schemas = tools.groupBy("name").agg(
        *exprs(f"{parse_schema('min(parameters)')} AS schema", "true AS is_known")
    )
    argument_errors_sql = f"IF(parsed IS NULL, array('invalid_json'), {validation_errors('parsed', 'schema')})"
    problems_sql = f"""array_compact(concat(
        array(IF(reply IS NULL, 'no_result', NULL), IF(reply.turn < message.turn, 'early_result', NULL),
            IF(level IS NULL, 'cycle', NULL), IF(is_unresolved, 'unresolved_reference', NULL),
            IF(is_known, NULL, 'unknown_tool'), IF(is_lossy, 'inexact_number', NULL)),
        {argument_errors_sql}))"""
    canonical_args_sql = (
        "IF(parsed IS NULL OR is_lossy, CAST(arguments AS variant), parsed)"
    )
    call_json_sql = f"to_json(struct({canonical_args_sql} AS arguments, id, name))"
    return (
        skew_join(calls, schemas, "name", "left")
        .join(links, ["message", "place"], "left")
        .join(unresolved, ["message", "place"], "left")
        .selectExpr("*", evaluate_once("struct(try_parse_json(arguments) AS parsed)"))
        .selectExpr("*", f"parsed IS NOT NULL AND {_LOSES_PRECISION} AS is_lossy")
        .selectExpr("*", f"{problems_sql} AS problems", f"{call_json_sql} AS call_json")
    )


def _build_turns(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message, except linked results. `lines` holds the JSON of the message and its call results.

    Messages with no tool calls or results pass through without a shuffle.
    """
    links = materialize_as_table(_links(messages))
    result_json_sql = "IF(reply IS NULL, NULL, to_json(struct(result AS content, 'tool' AS role, id AS tool_call_id)))"
    problems_sql = "transform(problems, problem -> struct(message.turn, id AS call_id, problem AS problem))"
    call_sql = f"struct(level IS NULL, level, place, call_json, {result_json_sql} AS result_json, {problems_sql} AS problems)"
    # The calls are already canonical JSON, so splice them into the empty array at the end of the message.
    json_prefix_sql = "btrim(to_json(struct(text AS content, role, CAST(array() AS array<int>) AS tool_calls)), ']}')"
    caller_json_sql = (
        f"concat({json_prefix_sql}, array_join(calls.call_json, ','), ']}}')"
    )
    caller_turns = (
        _validate_tool_calls(_explode_tool_calls(messages), links, tools)
        .groupBy("message", "role")
        .agg(
            *exprs(
                "max(text) AS text", f"sort_array(collect_list({call_sql})) AS calls"
            )
        )
        .selectExpr("*", "array_compact(calls.result_json) AS results")
        .selectExpr(
            "message",
            f"array_prepend(results, {caller_json_sql}) AS lines",
            "size(calls) AS n_calls",
            "size(results) AS n_linked",
            "flatten(calls.problems) AS problems",
        )
    )
    is_result_sql = "(tool_call_id IS NOT NULL OR role <=> 'tool')"
    orphan_problem_sql = (
        "struct(turn, tool_call_id AS call_id, 'orphan_result' AS problem)"
    )
    orphan_results = messages.filter(f"NOT is_caller AND {is_result_sql}").join(
        links.selectExpr("reply AS message"), "message", "left_anti"
    )
    other_turns = orphan_results.unionByName(
        messages.filter(f"NOT is_caller AND NOT {is_result_sql}")
    ).selectExpr(
        "message",
        "array(to_json(struct(text AS content, role, tool_call_id))) AS lines",
        "0 AS n_calls",
        "0 AS n_linked",
        f"IF({is_result_sql}, array({orphan_problem_sql}), array()) AS problems",
    )
    return materialize_as_table(caller_turns).unionByName(other_turns)


def format_transcripts(
    messages: DataFrame, tools: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per `conv_id` and `part` of `part_turns` turns, with counts, `problems` and the `transcript`.

    `tools` has each tool's `name` and the JSON Schema of its `parameters`; for duplicate names, the lexicographically
    smallest schema is used. The transcript is compact JSON with sorted keys and no null fields. A message's calls are
    sorted topologically, and their results follow the message in the same order. A conversation's `n_parts` parts are
    all `valid` if none of them has a problem, and all invalid otherwise. The problem codes are:

    - `no_result`: also reported for a call whose id is null or duplicates an earlier call in the conversation.
    - `orphan_result`: the id matches no call or duplicates an earlier result. The result stays at its own turn.
    - `inexact_number`: parsing a number would lose precision. As with invalid JSON, the arguments are kept as a string.
    - `early_result`, `cycle`, `unresolved_reference`, `unknown_tool`, `invalid_json`, or a schema validation error.

    Identical rows are deduplicated, and nothing else is dropped. Null turns sort last, ties are broken by content hash,
    and rows with a null `conv_id` form one conversation. Missing tool columns are treated as null, and extra columns
    are ignored.
    """
    configure_session(messages.sparkSession)
    turns = _build_turns(_prepare_messages(messages), tools).selectExpr(
        "message.conv_id", "*"
    )
    lines_sql = "array_join(flatten(turns.lines), ',')"
    multipart_conversations = materialize_as_table(
        turns.groupBy(*exprs("struct(conv_id) AS conversation"))
        .agg(
            *exprs(
                f"ceil(count(DISTINCT message) / {part_turns}) AS n_parts",
                "max(size(problems)) = 0 AS valid",
            )
        )
        .filter("n_parts > 1")
    )
    return (
        with_row_number_per_key(turns, ["conv_id"], ["message"], "place")
        .groupBy("conv_id", *exprs(f"(place - 1) DIV {part_turns} AS part"))
        .agg(
            *exprs(
                "sum(size(lines)) AS n_messages",
                "sum(n_calls) AS n_calls",
                "sum(n_linked) AS n_linked",
            ),
            *exprs("sort_array(collect_list(struct(place, lines, problems))) AS turns"),
        )
        .selectExpr("*", "struct(conv_id) AS conversation")
        .transform(skew_join, multipart_conversations, "conversation", "left")
        .selectExpr(
            "* EXCEPT (conversation, turns, n_parts, valid)",
            "coalesce(valid, size(flatten(turns.problems)) = 0) AS valid",
            "flatten(turns.problems) AS problems",
            f"""concat('{{"messages":[', {lines_sql}, ']}}') AS transcript""",
            "coalesce(n_parts, 1) AS n_parts",
        )
    )
