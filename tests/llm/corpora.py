"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatwise.operators.table import create_local_df
from flatwise.runtime.storage import stage

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "id",
    "count",
    "offset",
    "size",
    "position",
    "_word",
    "a.b",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(n_words: int, seed: Hashable) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def random_prose(n_words: int, seed: Hashable) -> str:
    return " ".join(random_words(n_words, seed))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Stage the rows in a few partitions, adding the columns in `CONFLICTING_COLUMN_NAMES`."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return stage(
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}),
        "given",
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
