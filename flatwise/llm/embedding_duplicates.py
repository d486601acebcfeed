"""Find near-duplicate vectors with an exact range join on cosine similarity.

1. Deduplicate identical vectors into a single point.
2. Partition each label's points into cells around pivots sampled from the vectors.
3. Replicate points near a boundary into the adjacent cell, so that cells join independently.
4. Split each cell into tiles of bounded size, each computed as one matrix product.

Pairs are never materialised: a tile emits one row per linked point. The pivots affect the cost but
never the result. Clustered vectors are cheap. For uniformly distributed high-dimensional vectors no
exact method can prune most pairs, so the work is quadratic per label, though spread across tiles.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_union,
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from flatwise.functions.columns import column, deterministic_uniform
from flatwise.llm.components import connected_components, follow
from flatwise.llm.documents import limit_text_batches
from flatwise.llm.pivot_cells import assign_cells, link_tile, select_spaced_pivots
from flatwise.runtime.parallel import register_pickle_by_value, get_shuffle_partitions
from flatwise.runtime.storage import stage

register_pickle_by_value(__name__)

# Cap on the total number of elements across all pivots, since they are collected and broadcast.
MAX_PIVOT_ELEMENTS = 1 << 21

_CELL_KEYS = ("space", "cell")


@dataclass(frozen=True)
class CosineSimilarityRules:
    """Similarity threshold and partitioning settings. Only `min_cosine` affects the result."""

    min_cosine: float = 0.98
    # Defaults to sqrt(number of vectors) / 4.
    n_pivots: int | None = None
    # Approximate number of points on each side of a tile.
    strip_points: int = 1024

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1 or self.strip_points < 1:
            raise ValueError(
                "The cosine must lie from -1 to 1, and strips cannot be empty"
            )


def _with_vector_keys(
    df: DataFrame, id_column: str, vector_column: str, label: Column
) -> DataFrame:
    """Return `id`, `vector`, the blocking key `space`, and a `digest` of the vector and space.

    The digest is null for vectors that cannot be linked.
    """
    vector = column(vector_column)
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    is_nonzero = (array_min(vector) != 0) | (array_max(vector) != 0)
    space = concat(size(vector).cast("string"), lit(":"), label.cast("string"))
    digest = struct(
        xxhash64(space, vector).alias("a"), xxhash64(vector, space).alias("b")
    )
    return df.select(
        column(id_column).alias("id"),
        vector.alias("vector"),
        space.alias("space"),
        when(label.isNotNull() & is_nonzero & is_finite, digest).alias("digest"),
    )


def _build_cell_assignment(
    valid_df: DataFrame, members: DataFrame, rules: CosineSimilarityRules
) -> Column:
    """Sample pivots and build an expression for each vector's `home` and replica cells (`visits`).

    Each space gets pivots in proportion to its row count. A space with no pivots is a single cell.
    """
    stats = (
        members.filter("digest IS NOT NULL")
        .selectExpr("count(*)", "max(width)")
        .first()
    )
    n_vectors, max_dim = (value or 1 for value in stats)
    n_pivots = min(
        rules.n_pivots or math.isqrt(n_vectors) // 4, MAX_PIVOT_ELEMENTS // max_dim
    )
    is_sampled = (
        deterministic_uniform(struct("id", "vector"), "pivot", 0) < n_pivots / n_vectors
    )
    samples = defaultdict(list)
    min_cosine = rules.min_cosine
    for space, vector in (
        valid_df.filter(is_sampled).select("space", "vector").take(n_pivots)
    ):
        samples[space].append(vector)
    by_space = {
        space: select_spaced_pivots(np.array(sample), min_cosine)
        for space, sample in samples.items()
    }
    pivots = valid_df.sparkSession.sparkContext.broadcast(by_space)

    @arrow_udf("home long, visits array<long>")
    def assign_cells_udf(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        codes = spaces.dictionary_encode().indices.to_numpy()
        order = codes.argsort(kind="stable")
        assignments = []
        for indices in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
            default_pivot = np.eye(1, len(vectors[indices[0]]))
            space_pivots = pivots.value.get(spaces[indices[0]].as_py(), default_pivot)
            assignments.append(
                assign_cells(vectors.take(indices), space_pivots, min_cosine)
            )
        return pa.concat_arrays(assignments).take(order.argsort())

    return assign_cells_udf("space", "vector")


def _assign_to_tiles(points: DataFrame, strip_points: int) -> DataFrame:
    """Replicate each point to every tile that needs it.

    A cell's home points are hashed into host strips, and all its points, including replicas, into
    guest strips. Each (host strip, guest strip) pair forms a tile.
    """
    cell_points = points.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    strip_counts = cell_points.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(expr("cell = home")) / strip_points).alias("n_hosts"),
        ceil(count("*") / strip_points).alias("n_guests"),
    )
    point_hash = "xxhash64(point_no)"
    host_tiles = f"transform(sequence(0, n_guests - 1), g -> pmod({point_hash}, n_hosts) * n_guests + g)"
    guest_tiles = f"transform(sequence(0, n_hosts - 1), h -> h * n_guests + pmod({point_hash}, n_guests))"
    return (
        cell_points.join(
            stage(strip_counts.filter("n_hosts > 0"), "cells"), list(_CELL_KEYS)
        )
        .selectExpr(
            "*",
            f"if(cell = home, {host_tiles}, array()) AS hosts",
            f"{guest_tiles} AS attends",
        )
        .withColumn("tile", explode(array_union("hosts", "attends")))
        .selectExpr(
            *(
                *_CELL_KEYS,
                "tile",
                "point",
                "point_no",
                "copies",
                "vector",
                "home",
                "visits",
            ),
            "array_contains(hosts, tile) AS is_host",
            "array_contains(attends, tile) AS is_guest",
        )
    )


def _links(points: DataFrame, rules: CosineSimilarityRules) -> DataFrame:
    """Return one row per tile and linked point, with the `point`, its `hub` and `n_links`."""
    key_type = points.schema["point"].dataType
    min_cosine = rules.min_cosine
    schema = (
        StructType()
        .add("point", key_type)
        .add("hub", key_type)
        .add("n_links", LongType())
    )
    return (
        _assign_to_tiles(points, rules.strip_points)
        .repartition(get_shuffle_partitions(points.sparkSession), *_CELL_KEYS, "tile")
        .groupBy(*_CELL_KEYS, "tile")
        .applyInArrow(lambda tile: link_tile(tile, min_cosine), schema)
    )


def embedding_duplicates(
    df: DataFrame,
    rules: CosineSimilarityRules = CosineSimilarityRules(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link vectors by double-precision cosine similarity and group them into connected components.

    Returns, for each row: `vec_id`; `n_links`, the number of other rows linked to it;
    `component_id`, the smallest id in its component; and `kept`, whether that id is its own.

    If `label_column` is set, only rows with equal labels are compared, and rows with a null label
    are never linked. Neither are null, empty or zero vectors, or those with a null, NaN or infinite
    element. Vectors of different lengths are not compared, and the threshold is inclusive.
    Duplicate rows count as copies and get the same result. A null id sorts first. Empty input
    returns no rows, and other columns are ignored.
    """
    limit_text_batches(df.sparkSession)
    label = column(label_column) if label_column else lit("")
    keyed = _with_vector_keys(df, id_column, vector_column, label)
    members = stage(
        keyed.select("id", "digest", size("vector").alias("width")), "vectors"
    )

    valid_df = keyed.filter("digest IS NOT NULL")
    points = valid_df.groupBy("space", "digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    assigned = points.withColumn(
        "cells", _build_cell_assignment(valid_df, members, rules)
    ).selectExpr(
        *("space", "struct(id, digest) AS point", "copies", "vector", "cells.*"),
        "monotonically_increasing_id() AS point_no",
    )
    points = stage(assigned, "points")
    links = stage(_links(points, rules), "tile-links")
    roots = connected_components(links.selectExpr("hub AS left", "point AS right"))

    link_counts = links.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    components = (
        follow(points.selectExpr("point", "copies", "point AS first"), "first", roots)
        .join(link_counts, "point", "left")
        .selectExpr(
            "point.digest", "first", "copies - 1 + coalesce(n_links, 0) AS n_links"
        )
    )
    # Stage the components so that AQE can split the skewed join for a point with many copies.
    matched = members.join(stage(components, "classes"), "digest")
    singletons = members.filter("digest IS NULL").selectExpr("id", "0L", "id")
    return (
        matched.selectExpr("id AS vec_id", "n_links", "first.id AS component_id")
        .union(singletons)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
