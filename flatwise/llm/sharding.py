"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a key maps to the next node clockwise. If
that shard is full, the key spills to the next node whose shard has capacity. Overflow is resolved
using per-arc key counts, a table whose size depends on the ring rather than on the data.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from flatwise.functions.columns import column
from flatwise.llm.documents import row_struct
from flatwise.llm.offsets import exclusive_running_sum, with_offsets
from flatwise.operators.ordering import add_row_number
from flatwise.runtime.storage import stage

RING_BITS = 60

# Ring tables hold only a few numbers per node. Rings larger than this use a shuffle join.
MAX_BROADCAST_NODES = 250_000

# A key is hot if its row count exceeds both thresholds, so there are fewer than 1,000 hot keys.
HOT_KEY_ROWS = 10_000
HOT_KEY_SHARE = 0.001


def _ring_position(*parts: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*parts), 64 - RING_BITS)


def _build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return the virtual nodes in clockwise order, with their `shard`, `point` and arc `length`."""
    ring_window = Window.orderBy("point", "id")
    last_point = F.max("point").over(Window.partitionBy())
    prev_point = coalesce(lag("point").over(ring_window), last_point - (1 << RING_BITS))
    return (
        spark.range(n_shards * virtual_nodes, numPartitions=1)
        .withColumn("point", _ring_position(lit("node"), "id"))
        .select(
            row_number().over(ring_window).alias("node"),
            expr(f"int(id div {virtual_nodes})").alias("shard"),
            "point",
            (col("point") - prev_point).alias("length"),
        )
    )


def _broadcast_if_small(df: DataFrame, n_nodes: int) -> DataFrame:
    return broadcast(df) if n_nodes <= MAX_BROADCAST_NODES else df


def _with_home_node(keys: DataFrame, ring: DataFrame, n_nodes: int) -> DataFrame:
    """Add the `node` that owns each `position`, using an equi-join on fixed-width ring cells."""
    cell_bits = n_nodes.bit_length()
    shift = RING_BITS - cell_bits
    arc_start = col("point") - col("length")
    cell_range = sequence(shiftright(arc_start, shift), shiftright("point", shift))
    cells = array_distinct(
        transform(cell_range, lambda cell: pmod(cell, 1 << cell_bits))
    )
    arcs = ring.select("node", "point", "length", explode(cells).alias("cell"))
    distance = pmod(col("point") - col("position"), 1 << RING_BITS)
    in_arc = (shiftright("position", shift) == col("cell")) & (distance < col("length"))
    return keys.join(_broadcast_if_small(arcs, n_nodes), in_arc).select(
        *keys.columns, "node"
    )


def _salt_hot_keys(keys: DataFrame, n_rows: int) -> DataFrame:
    """Add a salt column, `part`, that spreads hot keys across tasks and is 0 for other keys."""
    counts = keys.groupBy("position").count()
    hot_keys = counts.filter(
        col("count") > max(HOT_KEY_ROWS, HOT_KEY_SHARE * n_rows)
    ).collect()
    unsalted = keys.withColumn("part", lit(0))
    if not hot_keys:
        return unsalted
    is_hot = col("position").isin([row.position for row in hot_keys])
    salted = stage(
        keys.filter(is_hot).withColumn("part", spark_partition_id() + 1), "hot-keys"
    )
    return unsalted.filter(~is_hot).unionByName(salted)


def _spill_to_next_shard(arcs: DataFrame) -> DataFrame:
    """Allocate each arc's pending keys to the next non-full shard, up to its remaining capacity."""
    open_shard = when(col("room") > 0, struct("shard", "room", "capacity"))
    reverse_window = Window.orderBy(desc("node"))
    lookahead = reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    wraparound = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_shard = last(open_shard, ignorenulls=True)

    queued = exclusive_running_sum(col("waiting"), ["host.shard"], ["node"])
    n_allocated = greatest(least("waiting", col("host.room") - col("queued")), lit(0))
    allocation = struct(
        "host.shard",
        col("placed").alias("first_offset"),
        (col("placed") + col("granted")).alias("end_offset"),
        (col("host.capacity") - col("host.room") + col("queued")).alias("first_slot"),
    )
    allocations = (
        arcs.coalesce(1)
        .withColumn(
            "host", coalesce(next_shard.over(lookahead), next_shard.over(wraparound))
        )
        .withColumn("queued", queued)
        .withColumn("granted", n_allocated)
    )
    shard_totals = allocations.groupBy("host.shard").agg(
        F.sum("granted").alias("intake")
    )
    updated_grants = when(col("granted") > 0, array_append("grants", allocation))
    return (
        allocations.join(shard_totals.hint("merge"), "shard", "left")
        .withColumns(
            {
                "grants": coalesce(updated_grants, "grants"),
                "placed": col("placed") + col("granted"),
                "waiting": col("waiting") - col("granted"),
                "room": col("room") - coalesce("intake", lit(0)),
            }
        )
        .select(*arcs.columns)
    )


def _allocate_slots(
    ring: DataFrame, loads: DataFrame, n_rows: int, n_shards: int
) -> DataFrame:
    """Return the shard and first slot for each contiguous range of keys in an arc.

    Any iteration that leaves keys pending fills at least one shard, and typically half of the
    shards that still have capacity.
    """
    base_capacity, remainder = divmod(n_rows, n_shards)
    capacity = (col("shard") < remainder).cast("long") + base_capacity
    grant_type = (
        "struct<shard:int,first_offset:bigint,end_offset:bigint,first_slot:bigint>"
    )
    arcs = ring.join(loads, "node", "left").select(
        "node",
        "shard",
        capacity.alias("capacity"),
        capacity.alias("room"),
        coalesce("count", lit(0)).alias("waiting"),
        lit(0).cast("long").alias("placed"),
        array().cast(f"array<{grant_type}>").alias("grants"),
    )
    arcs = stage(arcs.repartition(1), "arcs")
    while not arcs.filter("waiting > 0").isEmpty():
        arcs = stage(_spill_to_next_shard(arcs), "arcs")
    return arcs.select(col("node").alias("from_node"), inline("grants"))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key_column: str = "doc_id",
    virtual_nodes: int = 256,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Shard sizes differ by at most one row. The result depends only on the rows and the ring. Adding
    a shard or a few rows leaves most assignments unchanged: apart from the new shard's share, only
    overflow rows move, which are about 0.4 / sqrt(`virtual_nodes`) of all rows.

    Null is treated as a regular key. Rows with equal keys, including duplicate rows, each get a
    slot, and are adjacent unless their shard fills up between them. Empty input gives empty output.
    Other columns pass through unchanged, except that existing `shard` or `slot` columns are
    overwritten. The key column is scanned several times, so `df` should be materialised.
    """
    if n_shards < 1 or virtual_nodes < 1:
        raise ValueError("A ring needs at least one shard and one node for each")
    n_nodes = n_shards * virtual_nodes
    n_rows = df.count()
    ring = stage(_build_hash_ring(df.sparkSession, n_shards, virtual_nodes), "ring")

    hashable_cols = (column(name) for name, dtype in df.dtypes if "map<" not in dtype)
    keys = df.select(
        row_struct(),
        _ring_position(column(key_column)).alias("position"),
        xxhash64(*hashable_cols).alias("content"),
    )
    node_keys = _with_home_node(_salt_hot_keys(keys, n_rows), ring, n_nodes)
    allocations = _allocate_slots(
        ring, node_keys.groupBy("node").count(), n_rows, n_shards
    )

    bucket = struct(
        "part", shiftright("position", RING_BITS - n_rows.bit_length() // 2)
    )
    ranked = with_offsets(node_keys, lit(1), "node", bucket, ["position", "content"])
    join_condition = expr(
        "node = from_node AND offset >= first_offset AND offset < end_offset"
    )
    slot = col("first_slot") + col("offset") - col("first_offset")
    output_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    joined = ranked.join(_broadcast_if_small(allocations, n_nodes), join_condition)
    return joined.select(output_row.alias("row")).select("row.*")


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Return each `row` with its Parquet file position, `place`, staging `df` first if needed."""
    try:
        meta = df.metadataColumn("_metadata")
        # Spark only zero-pads file numbers to five digits, so longer names must sort later.
        file_key = length(meta.file_path).alias("name_length"), meta.file_path.alias(
            "file"
        )
        position = struct(*file_key, meta.row_index.alias("row_index"))
        return df.select(row_struct(), position.alias("place"))
    except AnalysisException:
        return _with_row_positions(stage(df, "ordered"))


def shard_in_order(
    df: DataFrame, n_shards: int, *, key_column: str = "doc_id"
) -> DataFrame:
    """Assign shards like `assign_shards`, preserving the storage order of `df` within each shard.

    Each shard of a data mixture is therefore a mixture too. Each occurrence of a key is hashed onto
    the ring independently, which spreads a document's repeats across shards. Only keys and
    positions are ranked; full rows are shuffled once, in the final join with their slots. Edge
    cases are handled as in `assign_shards`.
    """
    indexed = _with_row_positions(df)
    keys = indexed.select(col("row")[key_column].alias("key"), "place")
    numbered = add_row_number(stage(keys, "keys"), "place", by=["key"], name="repeat")
    occurrences = stage(
        numbered.selectExpr("struct(key, repeat) AS reading", "place"), "readings"
    )
    sharded = assign_shards(occurrences, n_shards, key_column="reading").select(
        "place", "shard"
    )
    slots = add_row_number(
        stage(sharded, "shards"), "place", by=["shard"], name="number"
    )
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("number") - 1)
    )
    return (
        indexed.join(stage(slots, "slots"), "place")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, one file per shard, sorted by slot."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
