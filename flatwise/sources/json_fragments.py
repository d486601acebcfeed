"""Split large JSON documents into smaller ones with the same layout for parallel parsing.

Files are read as comma-delimited segments. A task cannot know whether its first segment starts
inside a string, so it tracks bracket depth for both cases. A window over one row per task then
resolves each task's initial state, and from that the depth of every comma. Arrays are split between
records and column-oriented objects between cells, and missing brackets are added to each fragment.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    count,
    expr,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sort_array,
    struct,
    try_element_at,
)

from flatwise.operators.joins import join_lookup
from flatwise.runtime.storage import materialize_summary, delete_staged, stage

_BLOCK_KEYS = ("file", "block_start")
_BUCKET_KEYS = (*_BLOCK_KEYS, "bucket")
_FRAGMENT_KEYS = ("file", "fragment_no")
_TRANSITION_COLUMNS = ("flips", "if_outside", "if_inside")


def scan_pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read delimited segments as `text`, with `file`, `file_size` and the task's `block_start`.

    Spark pushes filters on `file_size` down to the file listing, so pruned files are never opened.
    """
    return spark.read.text(
        path, lineSep=separator, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS block_start",
        "value AS text",
    )


def _depth_delta(brackets: Column) -> Column:
    """Return the number of opening brackets minus the number of closing brackets."""
    return regexp_count(brackets, lit(r"[\[{]")) - regexp_count(brackets, lit(r"[\]}]"))


def _accumulate_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition with the cumulative transition through that row.

    `flips` is 1 if a transition enters or leaves a string. `if_outside` and `if_inside` are its
    change in depth when it starts outside and inside a string, respectively.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flips = F.sum("flips").over(running_window)
    cumulative_columns = {
        "flips": flips % 2,
        "if_outside": F.sum(expr("if(flipped, if_inside, if_outside)")).over(
            running_window
        ),
        "if_inside": F.sum(expr("if(flipped, if_outside, if_inside)")).over(
            running_window
        ),
    }
    flipped = (flips - col("flips")) % 2 == 1
    return (
        transitions.withColumn("flipped", flipped)
        .withColumns(cumulative_columns)
        .drop("flipped")
    )


def _parse_segments(raw_segments: DataFrame, fragment_bytes: int) -> DataFrame:
    """Add each segment's `bucket` and the transition from its block's start to the next comma."""
    text = col("text")
    structural_chars = col("skeleton")
    delta_if_outside = _depth_delta(regexp_replace(structural_chars, '"[^"]*+"?', ""))
    segment_columns = {
        "piece_id": monotonically_increasing_id(),
        "n_bytes": octet_length(text).cast("long") + 1,
        "flips": regexp_count(structural_chars, lit('"')) % 2,
        "if_outside": delta_if_outside,
        "if_inside": _depth_delta(structural_chars) - delta_if_outside,
        "opens_object": text.rlike(r"\A\s*+\{"),
    }
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("piece_id")
    # Splitting at a misplaced comma would hide the syntax error from the parser.
    follows_value = ~right(rtrim(text, lit(" \t\r\n")), lit(1)).isin("", "[", "{")
    window_columns = {
        "between_values": follows_value
        & lead(text).over(block_window).rlike(r'\A\s*+[{"]'),
        "bucket": floor(F.sum("n_bytes").over(block_window) / fragment_bytes),
    }
    quotes_and_brackets = regexp_replace(text, r'(?s)\\.|[^"\[\]{}\\]++', "")
    transitions = (
        raw_segments.withColumn("skeleton", quotes_and_brackets)
        .withColumns(segment_columns)
        .drop("skeleton")
    )
    return _accumulate_transitions(transitions, block_window).withColumns(
        window_columns
    )


def _summarize_blocks(segments: DataFrame) -> DataFrame:
    """Return each block's initial parser state and its file's `is_object` and `ends_with_comma`."""
    block_totals = segments.groupBy(*_BLOCK_KEYS, "file_size").agg(
        *(max_by(name, "piece_id").alias(name) for name in _TRANSITION_COLUMNS),
        min_by("opens_object", "piece_id").alias("opens_object"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    file_window = Window.partitionBy("file")
    ordered_window = Window.partitionBy("file").orderBy("block_start")
    # The reader silently drops a trailing comma and the three-byte BOM.
    ends_with_comma = (col("file_size") - F.sum("n_bytes").over(file_window)).isin(0, 3)
    return _accumulate_transitions(block_totals, ordered_window).select(
        *_BLOCK_KEYS,
        lag("flips", 1, 0).over(ordered_window).alias("flips_before"),
        lag("if_outside", 1, 0).over(ordered_window).alias("depth_before"),
        first("opens_object").over(ordered_window).alias("is_object"),
        ends_with_comma.alias("ends_with_comma"),
    )


def _find_split_points(segments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find each bucket's first segment that is safe to split after, and count earlier splits."""
    can_split = """between_values AND flips = flips_before
        AND depth_before + if(flips_before = 0, if_outside, if_inside) = if(is_object, 2, 1)"""
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block_start", "bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        join_lookup(segments, blocks, _BLOCK_KEYS)
        .groupBy(*_BUCKET_KEYS, "is_object", "ends_with_comma")
        .agg(expr(f"min(piece_id) FILTER (WHERE {can_split}) AS cut"))
        .withColumn("cuts_before", count("cut").over(preceding_window))
        .withColumn("n_cuts", count("cut").over(file_window))
    )


def _assemble_fragments(segments: DataFrame, buckets: DataFrame) -> DataFrame:
    """Concatenate segments into each fragment's `text` and append its closing brackets."""
    sorted_segments = sort_array(
        collect_list(struct("block_start", "piece_id", "text"))
    )
    suffix = "if(fragment_no < n_cuts, if(is_object, '}}', ']'), if(ends_with_comma, ',', ''))"
    return (
        join_lookup(segments, buckets, _BUCKET_KEYS)
        .withColumn("fragment_no", expr("cuts_before + if(piece_id > cut, 1, 0)"))
        .groupBy(*_FRAGMENT_KEYS, "is_object", expr(suffix).alias("ending"))
        .agg(array_join(sorted_segments.text, ",").alias("text"))
        .selectExpr(*_FRAGMENT_KEYS, "is_object", "text || ending AS text")
    )


def _find_open_columns(fragments: DataFrame) -> DataFrame:
    """Find the `name` and position of the column that each non-initial object fragment continues."""
    names = """if(fragment_no = 0, json_object_keys(text),
        slice(json_object_keys('{"":{' || text), 2, length(text)))"""
    ordered_window = Window.partitionBy("file").orderBy("fragment_no")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    opened_columns = fragments.filter("is_object").select(
        *_FRAGMENT_KEYS, expr(names).alias("names")
    )
    return opened_columns.select(
        *_FRAGMENT_KEYS,
        last(try_element_at("names", lit(-1)), ignorenulls=True)
        .over(preceding_window)
        .alias("name"),
        (F.sum(array_size("names")).over(preceding_window) - 1).alias("first_place"),
    )


def split_json(
    spark: SparkSession, path: str, threshold_bytes: int, fragment_bytes: int
) -> DataFrame:
    """Split each file larger than `threshold_bytes` into documents of about `fragment_bytes`.

    Each fragment has `file`, a zero-based `fragment_no`, `text` and `first_place`, the position of
    its first column in the file. Invalid JSON always yields at least one invalid fragment, and a
    valid table yields only valid ones. Records are never split, regardless of their size.
    """
    raw_segments = scan_pieces(spark, path, ",").filter(
        col("file_size") > threshold_bytes
    )
    segments = stage(_parse_segments(raw_segments, fragment_bytes), "json-commas")
    buckets = materialize_summary(
        _find_split_points(segments, materialize_summary(_summarize_blocks(segments)))
    )
    fragments = stage(_assemble_fragments(segments, buckets), "json-fragments")
    delete_staged(segments)

    prefix = """CASE
        WHEN fragment_no = 0 THEN ''
        WHEN is_object THEN '{' || btrim(to_json(array(name)), '[]') || ':{'
        ELSE '['
    END"""
    return join_lookup(
        fragments,
        materialize_summary(_find_open_columns(fragments)),
        _FRAGMENT_KEYS,
        "left",
    ).selectExpr(
        *_FRAGMENT_KEYS,
        f"{prefix} || text AS text",
        "int(coalesce(first_place, 0)) AS first_place",
    )
