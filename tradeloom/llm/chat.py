"""Convert reply trees to training conversations by selecting the top branches and formatting each with a loss mask.

A turn is serialised as ``### ROLE: TEXT</turn>`` plus a newline. Both delimiters are backslash-escaped inside roles
and texts, so a message cannot inject another turn and ``parse_turns`` round-trips every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    lag,
    length,
    lit,
    nanvl,
    nullif,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from tradeloom.llm.batches import sanitize_text
from tradeloom.llm.workspace import workspace
from tradeloom.operators.joins import first_per_key, lookup, top_per_group, union_all
from tradeloom.scratch import checkpoint, stage_as_parquet

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

_ESCAPED_IN_TEXT = r"\\|#(?<=##)|/(?<=</)(?=turn>)"
_ESCAPED_IN_ROLE = rf"{_ESCAPED_IN_TEXT}| (?<=: )"
_MESSAGE_KEYS = ["tree", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to messages whose parent is the previous turn.

    Duplicate rows are kept as separate turns. Null turn numbers sort last, and ties are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    numbered = sanitized.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def format_branches(
    messages: DataFrame, max_branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each conversation's top ``max_branches`` root-to-leaf paths (all if None), one per row.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``; other columns are ignored. Branches are
    ranked by mean message ``score``, with ties broken by longer branch and then lower leaf id. The result has
    ``conv_id``, ``leaf_id``, ``score``, ``n_turns``, ``text`` and ``loss_mask``: the zero-based ``start`` and the
    ``length``, in code points, of each ``trained_role`` text.

    Null roles and texts become empty strings, null and NaN scores become 0, and a null ``conv_id`` is a valid
    conversation key. A message with a null or missing parent is a root. Messages with a null id, and those in or
    descending from a cycle, are dropped. Rows are deduplicated by message id, keeping the lowest values. Empty input
    produces empty output. Tree size and depth are unbounded, but each branch must fit in a single row.
    """
    keyed_messages = messages.where(col("message_id").isNotNull()).withColumn(
        "tree", struct("conv_id")
    )
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    parent_id = col("parent_id").cast(keyed_messages.schema["message_id"].dataType)
    edges = keyed_messages.select(
        *_MESSAGE_KEYS, parent_id.alias("parent_id"), score.alias("score")
    )
    with workspace(messages.sparkSession):
        edges = stage_as_parquet(
            first_per_key(edges, _MESSAGE_KEYS, ["parent_id", "score"])
        )
        steps = checkpoint(_expand_branches(edges, max_branches))
    contents = keyed_messages.select(
        *_MESSAGE_KEYS,
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    return _format_steps(lookup(steps, contents, _MESSAGE_KEYS, "inner"), trained_role)


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_masked_texts(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Return the unescaped text of each span in a loss mask."""
    return transform(
        loss_mask,
        lambda span: _unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def _expand_branches(edges: DataFrame, max_branches: int | None) -> DataFrame:
    """Return one row per message on each selected branch, with ``height`` as its distance from the branch's leaf."""
    jump_tables, root_paths = _build_jump_tables(edges)
    parents = edges.select("tree", col("parent_id").alias("message_id")).distinct()
    leaves = root_paths.join(parents, _MESSAGE_KEYS, "left_anti").withColumn(
        "score", col("total") / col("depth")
    )
    if max_branches is not None:
        with_sort_keys = leaves.withColumns(
            {"lower_score": -col("score"), "shorter": -col("depth")}
        )
        leaves = top_per_group(
            with_sort_keys,
            ["tree"],
            ["lower_score", "shorter", "message_id"],
            max_branches,
        )
    leaves = stage_as_parquet(
        leaves.selectExpr(
            *_MESSAGE_KEYS, "message_id AS leaf_id", "score", "depth", "0 AS height"
        )
    )

    # Apply the longest jumps first: on branches deep enough, each join adds the midpoints between known messages.
    steps = None
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        steps = union_all(
            leaves.where(col("depth").between(2**level + 1, 2 ** (level + 1))), steps
        )
        current = struct("message_id", "height")
        ancestor = struct(
            col("above").alias("message_id"), (col("height") + 2**level).alias("height")
        )
        steps = (
            lookup(
                steps,
                jump_table.where(col("above").isNotNull()).select(
                    *_MESSAGE_KEYS, "above"
                ),
                _MESSAGE_KEYS,
            )
            .select(
                "tree", "leaf_id", "score", "depth", inline(array(current, ancestor))
            )
            .where(col("height") < col("depth"))
        )
    return union_all(leaves.where(col("depth") == 1), steps).drop("depth")


def _build_jump_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return binary lifting tables, and the path ``depth`` and ``total`` score of each message reachable from a root.

    In table ``k``, ``above`` is the ancestor ``2**k`` steps up. Each self-join doubles that distance, so a depth of a
    million takes twenty joins. A tree is joined only while it has enough messages to reach the current depth.
    """
    sized_edges = lookup(
        edges, edges.groupBy("tree").agg(count("*").alias("size")), ["tree"], "inner"
    )
    paths = stage_as_parquet(
        sized_edges.selectExpr(
            *_MESSAGE_KEYS,
            "size",
            "parent_id AS above",
            "1L AS depth",
            "score AS total",
        )
    )
    jump_tables = []
    finished_paths = []
    prev_unresolved_count = None
    while True:
        is_large_tree = col("size") >= 2 ** len(jump_tables)
        # The unresolved count only plateaus above zero when there is a cycle.
        unresolved_count = paths.where(is_large_tree & col("above").isNotNull()).count()
        if unresolved_count in (0, prev_unresolved_count):
            return jump_tables, union_all(paths, *finished_paths).where(
                col("above").isNull()
            )
        finished_paths.append(paths.where(~is_large_tree))
        jump_tables.append(paths.where(is_large_tree))
        ancestors = (
            jump_tables[-1]
            .drop("size")
            .toDF("tree", "above", "further", "more_depth", "more_total")
        )
        doubled_paths = lookup(jump_tables[-1], ancestors, ["tree", "above"]).select(
            *_MESSAGE_KEYS,
            "size",
            col("further").alias("above"),
            (col("depth") + zeroifnull("more_depth")).alias("depth"),
            (col("total") + zeroifnull("more_total")).alias("total"),
        )
        paths = stage_as_parquet(doubled_paths)
        prev_unresolved_count = unresolved_count


def _format_steps(steps: DataFrame, trained_role: str) -> DataFrame:
    """Deduplicate messages, compute loss mask offsets, and aggregate each branch into one row.

    All three operations are keyed by branch, so they share one shuffle.
    """
    branch_window = Window.partitionBy("tree", "leaf_id").orderBy(
        desc("height"), "role", "text"
    )
    deduped = steps.withColumn(
        "repeated", lag("height").over(branch_window).eqNullSafe(col("height"))
    ).where("!repeated")
    escaped = deduped.withColumns(
        {
            "head": concat(
                lit(TURN_START), _escape("role", _ESCAPED_IN_ROLE), lit(ROLE_END)
            ),
            "body": _escape("text", _ESCAPED_IN_TEXT),
        }
    )
    turn_end = F.sum(length("head") + length("body") + len(TURN_END)).over(
        branch_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (turn_end - len(TURN_END) - length("body")).cast("int")
    span = when(
        col("role") == trained_role,
        struct(start.alias("start"), length("body").alias("length")),
    )
    turn = struct("height", concat("head", "body", lit(TURN_END)).alias("text"))
    return (
        escaped.select(
            "tree", "leaf_id", "score", turn.alias("turn"), span.alias("span")
        )
        .groupBy("tree", "leaf_id", "score")
        .agg(
            count("*").alias("n_turns"),
            array_join(sort_array(collect_list("turn"), asc=False)["text"], "").alias(
                "text"
            ),
            sort_array(collect_list("span")).alias("loss_mask"),
        )
        .select("tree.conv_id", "leaf_id", "score", "n_turns", "text", "loss_mask")
    )


def _escape(text_col: str, pattern: str) -> Column:
    return regexp_replace(text_col, pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")
