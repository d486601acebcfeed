"""The waterfall district rule with a user-supplied alias table of any size.

The table has `phrase_no`, `phrase` and `district` columns. Its phrases rank after the default
aliases, ordered by `phrase_no`. A phrase already in the defaults keeps its rank, but its district
is overridden. If the table has duplicate phrases, the row with the lowest `phrase_no` is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    struct,
    try_element_at,
)

from flatwise.functions.columns import column, row_hash, literal_array
from flatwise.functions.districts import Aliases, district_by_waterfall, waterfall
from flatwise.operators.joins import join_lookup
from flatwise.operators.table import create_local_df
from flatwise.runtime.parallel import get_shuffle_partitions
from flatwise.runtime.storage import collect_if_small, stage
from flatwise.vocabulary import DISTRICT_ALIASES


def _merge_alias_dictionaries(
    custom_aliases: DataFrame, defaults: Aliases
) -> DataFrame:
    """Merge aliases into one row per `phrase`, with its `district` and lookup-order `rank`."""
    defaults_df = create_local_df(
        custom_aliases.sparkSession,
        ((0, phrase_no, *entry) for phrase_no, entry in enumerate(defaults.items())),
        "origin int, phrase_no long, phrase string, district string",
    )
    aliases_df = defaults_df.unionByName(custom_aliases.withColumn("origin", lit(1)))
    rank = struct("origin", "phrase_no")
    return aliases_df.groupBy("phrase").agg(
        F.min(rank).alias("rank"),
        expr("min_by(district, struct(-origin, phrase_no)) AS district"),
    )


def _find_alias_matches(addresses: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return the aliases that occur in the `text` of each `_address`, in lookup order.

    Every substring whose length matches that of some phrase is equi-joined to the aliases, so
    the cost scales with the text length rather than the number of phrases.
    """
    lengths = [n for (n,) in aliases_df.select(length("phrase")).distinct().collect()]
    sliding_windows = regexp_extract_all(
        "text", lit(f"(?s)(?=(.{{0,{max(lengths)}}}))")
    )
    substrings_df = (
        addresses.repartition(get_shuffle_partitions(addresses.sparkSession))
        .select("_address", explode(sliding_windows).alias("rest"))
        .withColumn("length", explode(literal_array(lengths)))
        .filter("length <= length(rest)")
        .selectExpr("_address", "left(rest, length) AS phrase")
    )
    matches = join_lookup(substrings_df, aliases_df, ["phrase"]).groupBy("_address")
    return matches.agg(
        expr("sort_array(collect_set(struct(rank, phrase, district))) AS found")
    )


def _resolve_by_join(addresses: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Resolve distinct (`_address`, `text`) rows to (`_address`, `_district`) rows."""
    phrases = col("found.phrase")
    districts = map_from_arrays(phrases, col("found.district"))
    district = waterfall(
        col("text"), phrases, lambda alias: try_element_at(districts, alias)
    )
    joined_df = addresses.join(
        _find_alias_matches(addresses, aliases_df), "_address", "left"
    )
    return joined_df.select("_address", district.alias("_district"))


def add_district_with_aliases(
    df: DataFrame,
    custom_aliases: DataFrame,
    address: str = "diachi",
    output: str = "quan",
    defaults: Aliases = DISTRICT_ALIASES,
) -> DataFrame:
    """Add each row's district as the `output` column.

    A small alias table is inlined in the query plan, which avoids a shuffle. A large one
    stays distributed and is joined with the distinct addresses.
    """
    custom_aliases = custom_aliases.select("phrase_no", "phrase", "district")
    local_df = collect_if_small(custom_aliases)
    if local_df is not None:
        overrides = {}
        for _, phrase, district in sorted(local_df.collect()):
            overrides.setdefault(phrase, district)
        return df.withColumn(
            output, district_by_waterfall(address, {**defaults, **overrides})
        )

    keyed_df = df.withColumn("_address", row_hash([address]))
    addresses = keyed_df.select(
        "_address", lower(column(address)).alias("text")
    ).distinct()
    aliases_df = stage(_merge_alias_dictionaries(custom_aliases, defaults), "aliases")
    districts_df = stage(
        _resolve_by_join(stage(addresses, "addresses"), aliases_df), "districts"
    )
    joined_df = join_lookup(keyed_df, districts_df, ["_address"])
    return joined_df.withColumn(output, col("_district")).drop("_address", "_district")
