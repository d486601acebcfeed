"""Conversion of reply trees into training conversations.

Messages have the columns `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths
are resolved by pointer doubling, so a tree of depth d takes about log2(d) self-joins. These joins
shuffle ids rather than text, and a large tree is never collected into a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from flatwise.functions.columns import finite_or_null
from flatwise.llm.chat_template import ChatTemplate
from flatwise.llm.documents import text_or_empty
from flatwise.llm.offsets import exclusive_running_sum
from flatwise.llm.sieve import BitmapFilter
from flatwise.runtime.storage import stage

# Trees with at most this many messages have their texts processed in one task. Does not affect results.
SMALL_TREE_MESSAGES = 256

_PATH_COLUMNS = ("conv_id", "leaf_id", "score")


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into a linear chain of replies.

    All rows are kept, including duplicates. Ties in `turn` are broken by role and text, nulls last.
    Only tied texts are part of the sort key, so ids are assigned without shuffling the other texts.
    """
    ties = turns.groupBy("conv_id", "turn").count().filter("count > 1").drop("count")
    flagged_turns = BitmapFilter(ties).mark(
        turns.select("conv_id", "turn", "role", "text"), "tied"
    )
    tied_text = when(col("tied"), text_or_empty("text"))
    sort_keys = (asc_nulls_last("turn"), asc_nulls_last("role"), tied_text)
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    return flagged_turns.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    ).selectExpr("*", "nullif(message_id - 1, 0) AS parent_id", "0d AS score")


def _with_node_keys(messages: DataFrame) -> DataFrame:
    """Drop messages with a null id and add `node` and `parent` keys that include the `conv_id`."""

    def build_key(column_name: str) -> Column:
        cast_id = col(column_name).cast(messages.schema["message_id"].dataType)
        return when(cast_id.isNotNull(), struct("conv_id", cast_id.alias("id")))

    return messages.filter("message_id IS NOT NULL").select(
        "conv_id",
        build_key("message_id").alias("node"),
        build_key("parent_id").alias("parent"),
        coalesce(finite_or_null(col("score").cast("double")), lit(0.0)).alias("score"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )


def _build_ancestor_tables(edges: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables that map each `node` to its `ancestor` 1, 2, 4, ... hops up.

    Each row also has the number of messages traversed and their `total` score. `ancestor` is null
    beyond the root. If an iteration resolves no new nodes, only cycles remain and the loop stops.
    """
    levels = [edges]
    n_unresolved = edges.filter("ancestor IS NOT NULL").count()
    while n_unresolved:
        level = levels[-1]
        ancestors = level.select(
            col("node").alias("ancestor"), struct("*").alias("above")
        )
        next_level = level.filter("ancestor IS NOT NULL").join(
            ancestors, "ancestor", "left"
        )
        next_level = next_level.selectExpr(
            "node",
            "above.ancestor",
            "n_turns + coalesce(above.n_turns, 0) AS n_turns",
            "total + coalesce(above.total, 0) AS total",
        )
        levels.append(
            stage(level.filter("ancestor IS NULL").unionByName(next_level), "ancestors")
        )
        prev_unresolved = n_unresolved
        n_unresolved = levels[-1].filter("ancestor IS NOT NULL").count()
        if n_unresolved == prev_unresolved:
            break
    return levels


def _best_leaves(levels: list[DataFrame], branches: int | None) -> DataFrame:
    """Return the leaves of each conversation's top-ranked paths, with each path's mean `score`."""
    parents = levels[0].selectExpr("ancestor AS node").distinct()
    leaves = (
        levels[-1]
        .filter("ancestor IS NULL")
        .join(parents, "node", "left_anti")
        .selectExpr("node AS leaf", "total / n_turns AS score")
    )
    if branches is None:
        return leaves
    rank = F.row_number().over(
        Window.partitionBy("leaf.conv_id").orderBy(desc("score"), "leaf")
    )
    return leaves.withColumn("rank", rank).filter(col("rank") <= branches).drop("rank")


def _expand_paths(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return one row per `node` on each leaf's path, with its `height` above the leaf."""
    path_nodes = leaves.selectExpr("*", "leaf AS node", "0L AS height")
    for power, level in reversed(list(enumerate(levels[:-1]))):
        ancestors = level.filter("ancestor IS NOT NULL").select("node", "ancestor")
        node_and_ancestor = (
            "inline(array(struct(node, height),"
            f" struct(ancestor AS node, height + {1 << power} AS height)))"
        )
        path_nodes = path_nodes.join(ancestors, "node", "left").selectExpr(
            "leaf", "score", node_and_ancestor
        )
        path_nodes = path_nodes.filter("node IS NOT NULL")
    return path_nodes.selectExpr(
        "leaf.conv_id", "leaf.id AS leaf_id", "score", "height", "node"
    )


def _with_texts(
    path_nodes: DataFrame, keyed_messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join message content (`said`) to path nodes, returning small and large trees separately.

    Texts in small trees are shuffled once, by conversation, which also co-locates each path.
    Large trees are joined by message to distribute the work across all tasks.
    """
    tree_sizes = keyed_messages.groupBy("conv_id").count()
    large_tree_filter = BitmapFilter(
        tree_sizes.filter(f"count > {SMALL_TREE_MESSAGES} OR conv_id IS NULL").drop(
            "count"
        )
    )
    texts = keyed_messages.selectExpr(
        "conv_id", "node", "struct(score, parent, role, text) AS said"
    )
    best_version = F.max("said").alias("said")

    leaf_to_root_ids = sort_array(collect_list(struct("height", "node.id"))).id
    paths = (
        large_tree_filter.rest(path_nodes)
        .groupBy(*_PATH_COLUMNS)
        .agg(leaf_to_root_ids.alias("upwards"))
    )
    # An inner join would push a filter into `texts` and prevent shuffle reuse between the two outputs.
    by_conversation = (
        large_tree_filter.rest(texts)
        .join(paths, "conv_id", "left")
        .withColumn("height", expr("coalesce(array_position(upwards, node.id), 0) - 1"))
        .filter("height >= 0")
        .groupBy(*_PATH_COLUMNS, "height")
        .agg(best_version)
    )
    by_message = large_tree_filter.passing(texts).groupBy("node").agg(best_version)
    return by_conversation, large_tree_filter.passing(path_nodes).join(
        by_message, "node"
    )


def _format_paths(path_nodes: DataFrame, template: ChatTemplate) -> DataFrame:
    """Apply the chat template to each path's messages, root first, and return one row per path."""
    heading = template.heading(col("said.role"))
    text = template.escape(col("said.text"))
    turns = path_nodes.select(
        *_PATH_COLUMNS,
        "height",
        concat(heading, text, lit(template.turn_end)).alias("turn"),
        when(col("said.role") == "assistant", length(heading)).alias("loss_from"),
    ).withColumn(
        "before", exclusive_running_sum(length("turn"), _PATH_COLUMNS, [desc("height")])
    )
    end = col("before") + length("turn") - len(template.turn_end)
    span = struct((col("before") + col("loss_from")).alias("start"), end.alias("end"))
    sorted_turns = sort_array(collect_list(struct("before", "turn")))
    spans = sort_array(collect_list(when(col("loss_from").isNotNull(), span)))
    return turns.groupBy(*_PATH_COLUMNS).agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns.turn, "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    branches: int | None = 1,
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each conversation, or all paths if None.

    Paths are ranked by mean message score, with ties broken by the smaller leaf id. Returns one row
    per path with `conv_id`, `leaf_id`, `score`, `n_turns`, the `formatted` text and `loss_spans`:
    the `start` and exclusive `end` offsets, in code points, of each assistant message.

    Null roles and texts are treated as empty, missing scores default to 0, and texts are never
    truncated. Rows with a null `conv_id` form their own conversation. A message with a null or
    missing parent is a root. Messages that have no id, are in a cycle or descend from one are
    excluded. Duplicate ids are resolved by keeping the row with the highest score, then parent,
    role and text. Empty input returns no rows. Other columns are ignored.
    """
    if branches is not None and branches < 1:
        raise ValueError("Choose at least one branch")
    keyed_messages = _with_node_keys(messages)
    edges = keyed_messages.groupBy("node").agg(
        F.max(struct("score", "parent")).alias("best")
    )
    edges = edges.selectExpr(
        "node", "best.parent AS ancestor", "1L AS n_turns", "best.score AS total"
    )
    levels = _build_ancestor_tables(stage(edges, "ancestors"))
    path_nodes = stage(_expand_paths(_best_leaves(levels, branches), levels), "paths")
    small_tree_nodes, large_tree_nodes = _with_texts(path_nodes, keyed_messages)
    return _format_paths(small_tree_nodes, template).unionByName(
        _format_paths(large_tree_nodes, template)
    )
