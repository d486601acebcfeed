"""Exact Jaccard similarity self-join on word shingles, using size bands and bitmap signatures.

1. Deduplicate documents with identical shingle sets.
2. Block the sets on their rarest shingles. Every matching pair (link) shares at least one block.
3. Split each block into bands of similar set size, and each band into strips of bounded size.
   A tile compares one pair of strips.
4. Within each tile, compute an upper bound on every overlap from bitmap popcounts.
5. Recompute shingles only for the remaining candidates and intersect their sorted arrays.

Counting links requires every tile. Clustering alone uses two passes instead: a few tiles per strip
connect the large components, then only sets in different components are compared. This gives the
same clusters with work that is linear in the size of a near-duplicate cluster.

Pairs are never materialized: each tile emits one row per linked set. The only approximation is
that shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from flatwise.llm.components import connected_components, follow
from flatwise.llm.documents import (
    document_key,
    filter_kept_documents,
    limit_text_batches,
    text_or_empty,
)
from flatwise.llm.shingles import shingle_sets, compute_signatures
from flatwise.llm.sieve import BitmapFilter
from flatwise.llm.tiles import prefilter_tile, verify_tile
from flatwise.runtime.parallel import get_shuffle_partitions
from flatwise.runtime.storage import delete_staged, stage

_BAND_KEYS = ("block", "band")
_TILE_KEYS = (*_BAND_KEYS, "low_strip", "high_strip")


@dataclass(frozen=True)
class JaccardSimilarityRules:
    """Similarity criteria and limits on how much of a band one task compares at a time."""

    shingle_words: int = 5
    threshold: float = 0.75
    # Approximate number of sets per strip, reduced for large sets. Does not affect results.
    strip_sets: int = 512
    strip_shingles: int = 1 << 21

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.strip_sets) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles and strips cannot be empty, and the threshold is in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _size_band(size: Column) -> Column:
    """Return the band for `size`. Each band covers sizes from 2**(band - 1) to 2**band - 1."""
    return length(F.bin(size))


def _assign_to_blocks(
    signatures: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Assign each set to its blocks, once per band that could contain a smaller matching set.

    A shingle's block id is the lowest row number containing it, so the many shingles shared by
    near duplicates map to only a few blocks.
    """
    postings = signatures.select("row_no", explode("rarest").alias("shingle"))
    row_ranges = postings.groupBy("shingle").agg(
        F.min("row_no").alias("block"), F.max("row_no").alias("last_row")
    )
    shared = stage(
        row_ranges.filter("block < last_row").drop("last_row"), "shared-shingles"
    )
    min_match_size = expr(
        f"(n_shingles * {ratio.numerator} - 1) div {ratio.denominator} + 1"
    )
    bands = sequence(_size_band(min_match_size), _size_band(col("n_shingles")))
    return (
        BitmapFilter(shared.select("shingle"))
        .passing(postings)
        .join(shared, "shingle")
        .select("block", "row_no")
        .distinct()
        .join(sets.select("row_no", "n_shingles"), "row_no")
        .withColumn("band", explode(bands))
    )


def _fractional_strip_count(n_sets: Column, rules: JaccardSimilarityRules) -> Column:
    """Return the fractional number of strips needed for `n_sets` sets in the row's `band`."""
    per_strip = least(
        lit(rules.strip_sets), ceil(rules.strip_shingles / F.pow(2, "band"))
    )
    return n_sets / per_strip


def _candidate_bands(members: DataFrame, rules: JaccardSimilarityRules) -> DataFrame:
    """Return the bands that can contain a candidate pair, with their `n_strips`."""
    return (
        members.groupBy(*_BAND_KEYS)
        .agg(count("*").alias("n_sets"), F.min("n_shingles").alias("smallest"))
        .filter((col("n_sets") > 1) & (_size_band(col("smallest")) == col("band")))
        .select(
            *_BAND_KEYS,
            ceil(_fractional_strip_count(col("n_sets"), rules)).alias("n_strips"),
        )
    )


def _strip_range(start: str, end: str) -> Column:
    return expr(f"if({start} < {end}, sequence({start}, {end} - 1), array())")


def _assign_to_tiles(
    strip_members: DataFrame, other_strips: Column, sets: DataFrame
) -> DataFrame:
    """Replicate each set and its bitmap to the tiles that pair its `strip` with `other_strips`."""
    return (
        strip_members.withColumn("other", explode(other_strips))
        .withColumn("low_strip", least("strip", "other"))
        .withColumn("high_strip", greatest("strip", "other"))
        .select(*_TILE_KEYS, "strip", "row_no")
        .join(sets.drop("set_key"), "row_no")
    )


def _neighbouring_strips() -> Column:
    """Return the row's strip plus its parent and children in a binary tree of the band's strips."""
    neighbours = expr(
        "array_distinct(array(strip, (strip - 1) div 2, 2 * strip + 1, 2 * strip + 2))"
    )
    return F.filter(neighbours, lambda strip: strip < col("n_strips"))


def _assign_strips_by_component(
    components: DataFrame, rules: JaccardSimilarityRules
) -> DataFrame:
    """Assign each component (`family`) the range [`start`, `end`) of its band's `n_strips`.

    A component that fills at least half a strip gets dedicated strips and is their `owner`.
    Smaller components share strips and have a null `owner`.
    """
    owner = when(_fractional_strip_count(col("count"), rules) >= 0.5, col("family"))
    sizes = components.groupBy(*_BAND_KEYS, "family").count().withColumn("owner", owner)
    band_window = Window.partitionBy(*_BAND_KEYS)
    # Wrap the key in a struct to make the join null-safe.
    owner_key = struct("owner").alias("party")
    strips = (
        sizes.groupBy(*_BAND_KEYS, owner_key)
        .agg(ceil(_fractional_strip_count(F.sum("count"), rules)).alias("n_own"))
        .withColumn("end", F.sum("n_own").over(band_window.orderBy("party")))
        .withColumn("n_strips", F.sum("n_own").over(band_window))
    )
    return (
        sizes.select("*", owner_key)
        .join(strips, [*_BAND_KEYS, "party"])
        .selectExpr(
            *_BAND_KEYS,
            "family",
            "owner",
            "`end` - n_own AS start",
            "`end`",
            "n_strips",
        )
    )


def _links(
    texts: DataFrame, seats: DataFrame, rules: JaccardSimilarityRules
) -> DataFrame:
    """Return `document`, `hub` and `n_links` for each linked set in each tile.

    `seats` holds the set-to-tile assignments from `_assign_to_tiles`.
    """
    ratio = rules.ratio
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    tiles = seats.repartition(n_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
    prefiltered = tiles.applyInArrow(
        lambda tile: prefilter_tile(tile, ratio), seats.schema
    )
    candidates = stage(prefiltered, "screened")

    shingled = (
        BitmapFilter(candidates.select("document"))
        .passing(texts)
        .dropDuplicates(["document"])
        .select("document", shingle_sets("text", rules.shingle_words).alias("shingles"))
    )
    earlier = Window.partitionBy("document").orderBy("block")
    earlier = collect_set("block").over(
        earlier.rangeBetween(Window.unboundedPreceding, -1)
    )
    enriched = candidates.withColumn("earlier_blocks", sort_array(earlier))
    enriched = enriched.join(shingled, "document")

    key_type = candidates.schema["document"].dataType
    schema = (
        StructType()
        .add("document", key_type)
        .add("hub", key_type)
        .add("n_links", LongType())
    )
    tiles = enriched.repartition(n_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(
        lambda tile: verify_tile(tile.sort_by("row_no"), ratio), schema
    )


def _merge_components(
    texts: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    roots: DataFrame,
    rules: JaccardSimilarityRules,
) -> DataFrame:
    """Compare the `members` of large bands across components and return the merged `roots`."""
    labelled = members.join(sets.selectExpr("row_no", "document AS family"), "row_no")
    components = stage(follow(labelled, "family", roots), "families")
    strips = stage(_assign_strips_by_component(components, rules), "strips")
    strip = expr("start + pmod(xxhash64(row_no), `end` - start)")
    strip_members = components.join(strips, [*_BAND_KEYS, "family"]).withColumn(
        "strip", strip
    )
    external_strips = concat(
        _strip_range("0", "start"), _strip_range("`end`", "n_strips")
    )
    other_strips = when(col("owner").isNull(), _strip_range("0", "n_strips")).otherwise(
        external_strips
    )
    links = stage(
        _links(texts, _assign_to_tiles(strip_members, other_strips, sets), rules),
        "tile-links",
    )
    edges = links.selectExpr("hub AS left", "document AS right")
    cross_edges = follow(follow(edges, "left", roots), "right", roots).filter(
        "left != right"
    )
    cross_edges = stage(cross_edges.select("left", "right"), "bridges")
    delete_staged(components, strips, links)
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(roots))
    )


def _cluster_documents(
    docs: DataFrame,
    rules: JaccardSimilarityRules,
    id_column: str,
    text_column: str,
    count_links: bool,
) -> DataFrame:
    """Return each row's `document`, `n_shingles`, cluster root (`first`) and optional `n_links`."""
    limit_text_batches(docs.sparkSession)
    text = text_or_empty(text_column).cast("binary").alias("text")
    texts = docs.select(document_key(id_column, text_column), text)
    signatures = compute_signatures(texts, rules.shingle_words, rules.ratio)
    signatures = stage(
        signatures.withColumn("row_no", monotonically_increasing_id()), "signatures"
    )

    min_aggs = (
        F.min(name).alias(name)
        for name in ("row_no", "document", "n_shingles", "bitmap")
    )
    non_empty = signatures.filter("n_shingles > 0")
    sets = stage(
        non_empty.groupBy("set_key").agg(*min_aggs, count("*").alias("copies")), "sets"
    )

    members = stage(_assign_to_blocks(signatures, sets, rules.ratio), "blocks")
    bands = stage(_candidate_bands(members, rules), "bands")
    strip = pmod(xxhash64("row_no"), col("n_strips"))
    strip_members = members.join(bands, [*_BAND_KEYS]).withColumn("strip", strip)
    other_strips = (
        _strip_range("0", "n_strips") if count_links else _neighbouring_strips()
    )
    links = stage(
        _links(texts, _assign_to_tiles(strip_members, other_strips, sets), rules),
        "tile-links",
    )
    roots = connected_components(links.selectExpr("hub AS left", "document AS right"))
    # The first pass already covers every tile in bands with at most two strips.
    is_large_band = col("n_strips") > 2
    if not count_links and not bands.filter(is_large_band).isEmpty():
        large_band_members = strip_members.filter(is_large_band).select(
            *_BAND_KEYS, "row_no"
        )
        roots = _merge_components(texts, sets, large_band_members, roots, rules)

    link_counts = links.groupBy("document").agg(F.sum("n_links").alias("n_links"))
    clusters = (
        follow(sets.withColumn("first", col("document")), "first", roots)
        .join(link_counts, "document", "left")
        .selectExpr("set_key", "first", "copies - 1 + coalesce(n_links, 0) AS n_links")
    )
    # Staging the clusters lets AQE split the skewed join when a set has many duplicates.
    return signatures.join(stage(clusters, "classes"), "set_key", "left").selectExpr(
        "document",
        "n_shingles",
        "coalesce(first, document) AS first",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
    )


def near_duplicates(
    docs: DataFrame,
    rules: JaccardSimilarityRules = JaccardSimilarityRules(),
    *,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents with similar shingle sets and cluster them into connected components.

    Returns, for each row: `doc_id`; `n_shingles`, the size of its set; `component_id`, the smallest
    id in its component; and `n_links`, the number of other rows it matches. Counting links is
    quadratic in the size of a near-duplicate cluster; pass `count_links=False` to omit it.

    A text shorter than the shingle size forms a single shingle. Null and empty texts have empty
    sets and no links, and long texts are not truncated. Duplicate rows count as copies of each
    other. Null ids sort first. Empty input returns no rows, and other columns are ignored.
    """
    clusters = _cluster_documents(docs, rules, id_column, text_column, count_links)
    ids = clusters.withColumns(
        {"document": col("document.id"), "first": col("first.id")}
    )
    return ids.withColumnsRenamed({"document": "doc_id", "first": "component_id"})


def drop_near_duplicates(
    docs: DataFrame,
    rules: JaccardSimilarityRules = JaccardSimilarityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicates` cluster, with all columns."""
    clusters = _cluster_documents(
        docs, rules, id_column, text_column, count_links=False
    )
    keep_flags = clusters.selectExpr("document", "document = first AS kept")
    return filter_kept_documents(docs, keep_flags, document_key(id_column, text_column))
