"""Format chats that contain tool calls as canonical JSON, using only DataFrame operations.

A turn is a row of (``conv_id``, ``turn``, ``role``, ``text``). Assistant turns call tools, and tool turns return results::

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"url": "${a}"}, "depends_on": ["c"]}</tool_call>
    <tool_result>{"id": "b", "content": "..."}</tool_result>

A call depends on the calls listed in ``depends_on`` and on those whose result it references as ``${id}``. It can only
reference calls from the same or an earlier turn. Turn order is therefore already a topological order across turns, and
calls only need sorting within their turn's row. A conversation never has to be collected into a single task.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.llm.documents import text_or_empty
from starcellar.llm.json_schema import find_violations
from starcellar.operators.joins import skew_join, union_all
from starcellar.sources.scratch import checkpoint

# The tag that each role may use. In any other role's text, the tag is treated as plain text.
ROLE_TAGS = {"assistant": "tool_call", "tool": "tool_result"}

_CALL_JOIN_KEY = ["conv_id", "call_id"]


def format_chats(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message, per tool call with its result, and per unmatched result.

    ``tools`` maps each tool name to the JSON Schema of its arguments. The output columns are ``conv_id``, ``turn``,
    ``step``, ``kind`` (message, call or stray_result), ``call_id``, ``problems`` and ``json`` (compact, with sorted
    keys). When ordered by ``turn`` and ``step``, a call follows its turn's message and all its dependencies; ties keep
    their original order.

    Invalid records are flagged rather than dropped. A call's ``problems`` can include malformed, unknown_tool, schema
    violations, duplicate_id (an id belongs to the first call that uses it), cyclic_dependency (these calls sort last
    in their turn), unresolved_dependency, missing_result and early_result. An unmatched result is flagged as
    malformed, duplicate_result (only the first result is joined to the call) or unknown_call.

    Null text becomes an empty message, and a null role stays null. A null ``conv_id`` is treated as a regular
    conversation id, and a null ``turn`` sorts first. A duplicate input row duplicates its own output rows without
    affecting any others. Other columns are ignored.
    """
    turns_df = turns.select(
        "conv_id", "turn", F.col("role").cast("string"), text_or_empty().alias("text")
    )
    calls = checkpoint(_extract_calls(turns_df))
    results = checkpoint(_extract_results(turns_df))
    first_calls = (
        calls.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_JOIN_KEY)
        .agg(F.min("at").alias("first_call"))
    )
    first_results = (
        results.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_JOIN_KEY)
        .agg(F.min("at").alias("first_result"))
    )

    def join_first_occurrences(df: DataFrame) -> DataFrame:
        with_calls_df = skew_join(df, first_calls.hint("shuffle_hash"), _CALL_JOIN_KEY)
        return skew_join(
            with_calls_df, first_results.hint("shuffle_hash"), _CALL_JOIN_KEY
        )

    linked_calls_df = skew_join(
        join_first_occurrences(calls),
        _find_unresolved_calls(calls, first_calls),
        ["conv_id", "at"],
    )
    return union_all(
        [
            _format_messages(turns_df),
            _format_linked_calls(linked_calls_df, tools),
            _format_unmatched_results(join_first_occurrences(results)),
        ]
    )


def _block_pattern(role: str) -> str:
    """Return the regex for a role's tagged blocks. An unclosed block extends to the end of the text."""
    return rf"(?s)<{ROLE_TAGS[role]}>(.*?)(?:</{ROLE_TAGS[role]}>|\z)"


def _get_variant_field(body: Column, name: str, data_type: str = "string") -> Column:
    return F.try_variant_get(body, f"$.{name}", data_type)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _extract_calls(turns_df: DataFrame) -> DataFrame:
    """Return one row per call, with its ``step`` within the turn. ``at`` orders and identifies calls in a conversation."""
    blocks = F.regexp_extract_all("text", F.lit(_block_pattern("assistant")))
    parsed_calls = F.transform(
        blocks,
        lambda raw, index: _let(
            F.try_parse_json(raw), lambda body: _build_call_struct(raw, index, body)
        ),
    )
    exploded_df = turns_df.filter("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode(_let(parsed_calls, _topological_sort))
    )
    sort_key = F.struct(
        "turn", "col.call.place", F.xxhash64("col.call.raw").alias("digest")
    )
    return exploded_df.select(
        "conv_id",
        "turn",
        (F.col("pos") + 1).alias("step"),
        sort_key.alias("at"),
        "col.cyclic",
        "col.call.*",
    )


def _build_call_struct(raw: Column, index: Column, body: Column) -> Column:
    # Arguments may be an object or a JSON-encoded string. Both are read as JSON text.
    raw_arguments = _get_variant_field(body, "arguments")
    arguments = F.coalesce(
        F.to_json(F.try_parse_json(raw_arguments)),
        F.to_json(raw_arguments.cast("variant")),
        F.lit("{}"),
    )
    explicit_deps = F.coalesce(
        F.array_compact(_get_variant_field(body, "depends_on", "array<string>")),
        F.array(),
    )
    return F.struct(
        index.alias("place"),
        raw.alias("raw"),
        _get_variant_field(body, "id").alias("call_id"),
        _get_variant_field(body, "name").alias("name"),
        arguments.alias("arguments"),
        F.sort_array(
            F.array_union(
                explicit_deps, F.regexp_extract_all(arguments, F.lit(r"\$\{([\w-]+)\}"))
            )
        ).alias("needs"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort one turn's calls with Kahn's algorithm and return them as (``call``, ``cyclic``) structs.

    Each pass emits the calls with no pending dependencies. Any remaining calls are in a cycle or depend on one.
    """

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def split_pending(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.arrays_overlap(call.needs, pending_ids)

            ready = F.filter(state.waiting, lambda call: ~is_blocked(call))
            return build_state(
                F.concat(state.done, ready),
                F.filter(state.waiting, is_blocked),
                F.size(ready) > 0,
            )

        return F.when(
            state.moving, _let(F.array_compact(state.waiting.call_id), split_pending)
        ).otherwise(state)

    def build_state(
        sorted_nodes: Column, pending_nodes: Column, made_progress: Column
    ) -> Column:
        return F.struct(
            sorted_nodes.alias("done"),
            pending_nodes.alias("waiting"),
            made_progress.alias("moving"),
        )

    def finish(state: Column) -> Column:
        def restore_call(node: Column, step: Column) -> Column:
            return F.struct(
                F.get(calls, node.place).alias("call"),
                (step >= F.size(state.done)).alias("cyclic"),
            )

        return F.transform(F.concat(state.done, state.waiting), restore_call)

    nodes = F.transform(calls, lambda call: call.dropFields("raw", "name", "arguments"))
    return F.aggregate(
        calls,
        build_state(F.slice(nodes, 1, 0), nodes, F.size(calls) > 0),
        emit_ready_calls,
        finish,
    )


def _extract_results(turns_df: DataFrame) -> DataFrame:
    """Return one row per result. ``at`` orders results in a conversation and includes their content."""
    blocks = F.posexplode(
        F.regexp_extract_all("text", F.lit(_block_pattern("tool")))
    ).alias("place", "raw")
    body = F.try_parse_json("raw")
    sort_key = F.struct(
        "turn",
        "place",
        F.to_json(_get_variant_field(body, "content", "variant")).alias("content"),
    )
    exploded_df = turns_df.filter("role = 'tool'").select("conv_id", "turn", blocks)
    return exploded_df.select(
        "*",
        (F.col("place") + 1).alias("step"),
        _get_variant_field(body, "id").alias("call_id"),
        sort_key.alias("at"),
    )


def _find_unresolved_calls(calls: DataFrame, first_calls: DataFrame) -> DataFrame:
    """Return the calls that depend on an id not defined in the same or an earlier turn."""
    dependencies_df = calls.select("conv_id", "at", F.explode("needs").alias("call_id"))
    is_in_scope = ~_is_before("at.turn", "first_call.turn")
    unresolved_df = skew_join(
        dependencies_df,
        first_calls.hint("shuffle_hash"),
        _CALL_JOIN_KEY,
        "left_anti",
        is_in_scope,
    )
    return unresolved_df.select(
        "conv_id", "at", F.lit(True).alias("unresolved")
    ).distinct()


def _is_before(left_col: str, right_col: str) -> Column:
    return F.coalesce(
        F.col(left_col) < F.col(right_col), F.isnull(left_col) & F.isnotnull(right_col)
    )


def _format_messages(turns_df: DataFrame) -> DataFrame:
    """Format each turn's text with its tagged blocks removed, skipping turns that contain only blocks."""
    stripped_by_role = (
        F.when(
            F.col("role") == role,
            F.regexp_replace("text", rf"{_block_pattern(role)}\s*", ""),
        )
        for role in ROLE_TAGS
    )
    stripped_df = turns_df.withColumns(
        {
            "content": F.coalesce(*stripped_by_role, "text"),
            "step": F.lit(0),
            "call_id": F.lit(None),
        }
    )
    messages_df = stripped_df.filter(
        (F.col("content") == F.col("text")) | F.col("content").rlike(r"\S")
    )
    return _format_output(
        messages_df,
        "message",
        _matching_labels(),
        content=F.col("content"),
        role=F.col("role"),
    )


def _format_linked_calls(calls: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    calls = calls.withColumn("arguments", F.try_parse_json("arguments"))
    name = F.col("name")
    is_first_call = F.col("at") == F.col("first_call")
    is_malformed = F.isnull("call_id") | F.isnull(name)
    schema_violations = (
        F.when(name == tool, find_violations(F.col("arguments"), schema))
        for tool, schema in tools.items()
    )
    problems = _matching_labels(
        malformed=is_malformed,
        unknown_tool=name.isNotNull() & ~name.isin(*tools),
        duplicate_id=~is_first_call,
        cyclic_dependency=F.col("cyclic"),
        unresolved_dependency=F.col("unresolved"),
        missing_result=is_first_call & F.isnull("first_result"),
        early_result=is_first_call
        & F.isnotnull("first_result")
        & _is_before("first_result.turn", "turn"),
    )
    return _format_output(
        calls,
        "call",
        F.concat(problems, F.coalesce(*schema_violations, _matching_labels())),
        arguments=F.col("arguments"),
        depends_on=F.col("needs"),
        id=F.col("call_id"),
        name=name,
        result=F.when(is_first_call, F.try_parse_json("first_result.content")),
        unparsed=F.when(is_malformed, F.col("raw")),
    )


def _format_unmatched_results(results: DataFrame) -> DataFrame:
    is_malformed = F.isnull("call_id")
    problems = _matching_labels(
        malformed=is_malformed,
        unknown_call=~is_malformed & F.isnull("first_call"),
        duplicate_result=F.col("at") != F.col("first_result"),
    )
    return _format_output(
        results.filter(F.size(problems) > 0),
        "stray_result",
        problems,
        id=F.col("call_id"),
        result=F.try_parse_json("at.content"),
        unparsed=F.when(is_malformed, F.col("raw")),
    )


def _matching_labels(**conditions: Column) -> Column:
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.array_compact(labels.cast("array<string>"))


def _format_output(
    df: DataFrame, kind: str, problems: Column, **fields: Column
) -> DataFrame:
    """Build output rows with ``fields`` as key-sorted JSON, omitting SQL nulls. VARIANT values already have sorted keys."""
    record = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return df.select(
        "conv_id",
        "turn",
        "step",
        F.lit(kind).alias("kind"),
        F.col("call_id").cast("string"),
        problems.alias("problems"),
        F.to_json(record, {"ignoreNullFields": "true"}).alias("json"),
    )
