"""SimHash fingerprints (Charikar, 2002) and near-duplicate search by Hamming distance."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flatwise.functions.columns import json_literal
from flatwise.runtime.storage import stage

# Use every bit of a long except the sign bit, so that sums cannot overflow.
BITS = 63
_NARROW_LANE = 3
_WIDE_LANE = 21

# Approximate cost of shuffling one fingerprint, measured in pairwise comparisons.
SHUFFLE_COST = 150
# Buckets with more fingerprints than this are compared in tiles across several tasks.
STRIP_FINGERPRINTS = 4096


def _repeat_across_lanes(value: int, width: int) -> int:
    """Return an integer with `value` repeated every `width` bits."""
    return sum(value << shift for shift in range(0, BITS, width))


def simhashes(df: DataFrame, keys: Sequence[str], features: Column) -> DataFrame:
    """Compute the `simhash` of each row's distinct hashed `features`, dropping rows with none.

    Rows with equal `keys` produce one result and must have equal features, at most two million in
    total. Per-bit counters are packed into lanes of a long, so one addition updates many of them:
    first in narrow lanes for batches of seven features, then in wide lanes for the whole row.
    """
    batch_size = (1 << _NARROW_LANE) - 1
    hashes = (
        f"coalesce(get(features, at + {n}), 0) AS hash_{n}" for n in range(batch_size)
    )
    narrow_sums = (
        " + ".join(
            f"(hash_{n} >> {bit} & {_repeat_across_lanes(1, _NARROW_LANE)})"
            for n in range(batch_size)
        )
        + f" AS narrow_{bit}"
        for bit in range(_NARROW_LANE)
    )
    wide_sums = (
        f"sum(narrow_{bit % _NARROW_LANE} >> {bit - bit % _NARROW_LANE}"
        f" & {_repeat_across_lanes(batch_size, _WIDE_LANE)}) AS votes_{bit}"
        for bit in range(_WIDE_LANE)
    )
    # Adding the bias sets a lane's top bit exactly when more than half of the features have a 1.
    msb = _WIDE_LANE - 1
    ones = _repeat_across_lanes(1, _WIDE_LANE)
    bias = f"({(1 << msb) - 1} - sum(voters) div 2) * {ones} AS lift"
    majorities = (
        f"((votes_{bit} + lift >> {msb} & {ones}) << {bit})"
        for bit in range(_WIDE_LANE)
    )
    batch_offsets = (
        f"explode(sequence(0, nullif(size(features), 0) - 1, {batch_size})) AS at"
    )
    return (
        df.select(*keys, array_distinct(features).alias("features"))
        .selectExpr("*", batch_offsets)
        .selectExpr(
            *keys, f"least(size(features) - at, {batch_size}) AS voters", *hashes
        )
        .selectExpr(*keys, "voters", *narrow_sums)
        .groupBy(*keys)
        .agg(expr(bias), *map(expr, wide_sums))
        .selectExpr(*keys, f"{' | '.join(majorities)} AS simhash")
    )


def pigeonhole_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return masks such that fingerprints within `max_distance` bits match under at least one.

    Of `max_distance` + k blocks, at least k must match (Manku, Jain and Das Sarma, 2007). A larger
    k needs more masks but gives smaller buckets; k is chosen to minimise cost for `n_fingerprints`.
    """

    def estimate_cost(n_matching: int) -> float:
        n_blocks = max_distance + n_matching
        bucket_size = n_fingerprints / 2 ** (BITS * n_matching / n_blocks)
        return math.comb(n_blocks, n_matching) * (SHUFFLE_COST + bucket_size)

    n_matching = min(range(1, BITS - max_distance + 1), key=estimate_cost)
    n_blocks = max_distance + n_matching
    blocks = [
        sum(1 << bit for bit in range(start, BITS, n_blocks))
        for start in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, n_matching)]


def near_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return all `simhash` pairs `left` < `right` within Hamming distance `max_distance`.

    `fingerprints` should be a materialised table of distinct `simhash` values.
    """
    masks = json_literal(
        pigeonhole_masks(max_distance, fingerprints.count()), "array<bigint>"
    )
    postings = fingerprints.select("simhash", explode(masks).alias("mask")).selectExpr(
        "simhash", "xxhash64(mask, simhash & mask) AS bucket"
    )
    n_strips = ceil(count("*") / STRIP_FINGERPRINTS).alias("n_strips")
    hot_buckets = stage(
        postings.groupBy("bucket").agg(n_strips).filter("n_strips > 1"), "crowded"
    )

    strip = pmod(xxhash64("simhash"), col("n_strips"))
    tile = xxhash64("bucket", least(strip, "other"), greatest(strip, "other"))
    tiled_postings = (
        postings.join(hot_buckets, "bucket", "left")
        .fillna({"n_strips": 1})
        .withColumn("other", explode(sequence(lit(0), col("n_strips") - 1)))
        .select(tile.alias("tile"), "simhash")
    )
    return (
        tiled_postings.toDF("tile", "left")
        .join(tiled_postings.toDF("tile", "right"), "tile")
        .filter(f"left < right AND bit_count(left ^ right) <= {max_distance}")
        .select("left", "right")
        .distinct()
    )
