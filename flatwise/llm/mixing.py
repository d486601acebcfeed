"""Mix sources to target weights using a low-discrepancy schedule.

Each source is shuffled once per pass and split into blocks with equal word counts. The van der
Corput sequence, mapped through the sources' cumulative proportions, assigns a source to each slot.
The target proportions therefore hold over every contiguous range of the mix as well as overall.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
)

from flatwise.functions.columns import (
    column,
    json_literal,
    literal_array,
    deterministic_uniform,
)
from flatwise.llm.documents import document_key, row_struct, word_count
from flatwise.llm.offsets import exclusive_running_sum, with_offsets
from flatwise.runtime.storage import stage

# Each source's grid points are generated in runs of this length, distributed across tasks.
POINTS_PER_RUN = 4096


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using `default` for unlisted and null sources."""
    weight_map = json_literal(dict(weights), "map<string,double>")
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(literal_array(weights), source_index % len(weights))


@dataclass(frozen=True)
class MixRules:
    """Settings for the mix size, block size and shuffling."""

    # Target word count of the mix, as a multiple of the corpus word count.
    volume: float = 1.0
    # Maximum number of passes (epochs) over each source.
    max_passes: float = 2.0
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.volume, self.max_passes, self.block_words) <= 0:
            raise ValueError(
                "The volume, the passes and the block size must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan for `docs`, computed without shuffling any text."""

    docs: DataFrame
    key: Column
    # One row per `document`, with its `size` and its source's `source_size`, `weight`, `target`.
    documents: DataFrame
    # One row per document chunk: `n_words` words starting at `first_word`, located at offset
    # `place` in the block assigned to `slot`. Sort by slot and place to read the mix in order.
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken` (words sampled, including repeats) and `slots`."""
        doc_usage = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken"),
            sort_array(collect_list("slot")).alias("slots"),
        )
        joined = self.documents.join(doc_usage, "document", "left").fillna({"taken": 0})
        return joined.withColumn("slots", coalesce("slots", array()))

    def whole_documents(self) -> DataFrame:
        """Return the rows of `docs` in mix order, once per occurrence in the mix.

        Documents are ordered by the position of their first word. A document truncated by its
        source's quota is included if at least half of it was sampled. Writing the result directly
        preserves this order in the output files.
        """
        occurrences = self.pieces.groupBy("document", "pass_no", "size").agg(
            F.sum("n_words").alias("taken"),
            F.min("slot").alias("slot"),
            min_by("place", "slot").alias("place"),
        )
        # Join on JSON strings: Spark casts struct join keys, which would reshuffle the texts.
        selected = occurrences.filter("2 * taken >= size").withColumn(
            "document", to_json("document")
        )
        selected = stage(selected.select("document", "slot", "place"), "readings")
        rows = self.docs.select(row_struct(), to_json(self.key).alias("document"))
        scheduled = rows.dropDuplicates(["document"]).join(selected, "document")
        return scheduled.orderBy("slot", "place").select("row.*")


def _global_aggregate(aggregate: Column) -> Column:
    """Evaluate `aggregate` over all sources using an unpartitioned window."""
    return aggregate.over(Window.partitionBy())


def _with_targets(sources: DataFrame, rules: MixRules) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's pass limit.

    This is water-filling: sources reach their caps in order of size per weight. Assuming that only
    the first k are capped gives a lower bound on words per unit weight, exact for the correct k.
    """
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(rules.max_passes)).otherwise(0.0)
    order = [try_divide(cap, weight), "source"]
    remaining_words = _global_aggregate(F.sum("source_size")) * float(
        rules.volume
    ) - exclusive_running_sum(cap, [], order)
    remaining_weight = _global_aggregate(F.sum(weight)) - exclusive_running_sum(
        weight, [], order
    )
    return (
        sources.withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn("target", least(cap, weight * _global_aggregate(F.max("level"))))
        .drop("level")
    )


def _with_intervals(sources: DataFrame, rules: MixRules) -> DataFrame:
    """Assign each source a proportional range of 2**`bits` grid points, at least one per block."""
    max_words = floor(col("source_size") * float(rules.max_passes))
    n_blocks = col("n_blocks")
    total_blocks = col("all_blocks")

    def compute_boundary(blocks_before: Column) -> Column:
        spare_points = F.pow(2, col("bits")) - total_blocks
        return blocks_before + floor(
            try_divide(blocks_before, total_blocks) * spare_points
        )

    block_offset = exclusive_running_sum(n_blocks, [], ["source"])
    return (
        sources.withColumn("source_no", row_number().over(Window.orderBy("source")))
        .withColumn("quota", least(F.round("target").cast("long"), max_words))
        .withColumn("n_blocks", ceil(col("quota") / rules.block_words))
        .withColumn("all_blocks", _global_aggregate(F.sum(n_blocks)))
        .withColumn("bits", length(F.bin(total_blocks)))
        .withColumns(
            {
                "first_point": compute_boundary(block_offset),
                "end_point": compute_boundary(block_offset + n_blocks),
            }
        )
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to every `block` of each source.

    The first 2**bits van der Corput points cover the whole grid, and each point is its slot number
    bit-reversed. Bit-reversing the points in a source's interval therefore gives its slots.
    """
    last_point = col("end_point") - 1
    run_starts = sequence("first_point", last_point, lit(POINTS_PER_RUN))
    points = sequence("run", least(col("run") + POINTS_PER_RUN - 1, last_point))
    slots = (
        sources.filter("n_blocks > 0")
        .select("source_no", "bits", "end_point", explode(run_starts).alias("run"))
        .repartition(sources.sparkSession.sparkContext.defaultParallelism, "run")
        .select("source_no", "bits", explode(points).alias("point"))
        .withColumn(
            "slot", expr("bigint(conv(reverse(lpad(bin(point), bits, '0')), 2, 10))")
        )
    )
    bucket = expr("shiftright(slot, int(bits / 2))")
    ranked = with_offsets(slots, lit(1), "source_no", bucket, ["slot"])
    return ranked.select("source_no", col("offset").alias("block"), "slot")


def _split_into_blocks(documents: DataFrame, rules: MixRules) -> DataFrame:
    """Shuffle each source once per pass and split its words into blocks, up to its quota."""
    passes = sequence(lit(0), expr("int((quota - 1) div source_size)"))
    occurrences = (
        documents.filter("size > 0 AND quota > 0")
        .withColumn("pass_no", explode(passes))
        .withColumn(
            "draw",
            deterministic_uniform(struct("document", "pass_no"), "mix", rules.seed),
        )
    )
    n_buckets = ceil(sqrt("n_documents"))
    bucket = col("pass_no") * n_buckets + floor(col("draw") * n_buckets)
    positioned = with_offsets(
        occurrences, col("size"), "source_no", bucket, ["draw", "document"]
    )

    block_size = rules.block_words
    block_start = col("block") * block_size
    start = greatest("offset", block_start)
    end = least("stop", block_start + block_size)
    spanned_blocks = expr(
        f"sequence(offset div {block_size}, (stop - 1) div {block_size})"
    )
    return (
        positioned.filter("offset < quota")
        .withColumn("stop", least(col("offset") + col("size"), "quota"))
        .withColumn("block", explode(spanned_blocks))
        .select(
            "source_no",
            "block",
            (start - block_start).alias("place"),
            "document",
            "size",
            "pass_no",
            (start - col("offset")).alias("first_word"),
            (end - start).alias("n_words"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    rules: MixRules = MixRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix in which each source contributes its target word count, rounded to an integer.

    `weight` is an expression over `source` and `source_size`; null or negative weights count as 0.
    The result is deterministic for given rows and seed. Only the per-source summary table is ever
    processed in a single partition.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled;
    long texts span multiple blocks. Rows are deduplicated by id, text and source. If all sources
    are exhausted, the mix is smaller than requested. Empty input gives an empty mix. Other columns
    do not affect the plan.
    """
    source = column(source_column)
    key = (
        document_key(id_column, text_column)
        .withField("source", source)
        .alias("document")
    )
    sizes = stage(
        docs.select(key, word_count(text_column).alias("size")).distinct(), "sizes"
    )

    source_totals = sizes.groupBy("document.source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    weighted = source_totals.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    sources = stage(_with_intervals(_with_targets(weighted, rules), rules), "sources")

    documents = sizes.join(sources, col("document.source").eqNullSafe(col("source")))
    chunks = _schedule_blocks(sources).join(
        _split_into_blocks(documents, rules), ["source_no", "block"]
    )
    return MixPlan(
        docs,
        key,
        documents.select("document", "size", "source_size", "weight", "target"),
        chunks.drop("source_no", "block"),
    )
