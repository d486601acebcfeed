"""Exact BM25 ranking of a whole corpus for a set of queries.

The posting lists for each block of queries are grouped by shard, each shard is searched with
Block-Max MaxScore, and the per-shard top-k heaps are merged. A few shards are searched first: their
k-th best score becomes a threshold that prunes most of the work and output of the other shards.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from flatwise.functions.columns import column
from flatwise.llm.documents import TERM, ascii_lower, text_or_empty
from flatwise.llm.max_score import PostingList, top_k_documents
from flatwise.llm.posting_lists import LexicalIndex
from flatwise.operators.joins import BROADCAST_BYTES, measure_size_bytes
from flatwise.runtime.parallel import register_pickle_by_value, get_shuffle_partitions
from flatwise.runtime.storage import stage

register_pickle_by_value(__name__)

# Approximate total number of terms or results per block of queries.
BLOCK_ENTRIES = 200_000


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    Given N documents with L terms in total, a term with document frequency df has weight
    w = floor(1000 ln((2N + 2) / (2 df + 1))). A document with n terms has length norm
    m = 100 - b + floor(b n N / L). A term that occurs tf times in the document adds
    w floor(10^9 tf / (1000 tf + k1 m)) to its score.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 percent"
            )


def _search_shard(
    shard: pa.Table, k: int, ranking: Bm25, n_docs: int, n_terms: int
) -> pa.Table:
    """Return a shard's top `k` hits for each query in the `askers` column of its posting lists."""
    has_postings = shard["postings"].is_valid()
    documents = shard.filter(pc.invert(has_postings))
    posting_lists = shard.filter(has_postings)
    doc_ids = documents["doc_ids"][0].values
    b = ranking.b_percent
    tiebreakers = (
        -pc.array_sort_indices(doc_ids, null_placement="at_start").to_numpy().argsort()
    )
    norms = [
        100 - b + b * length * n_docs // n_terms
        for length in documents["lengths"][0].as_py()
    ]
    damping = ranking.k1_tenths * np.array(norms)

    def compute_impact(docs: np.ndarray, term_freqs: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + damping[docs])

    postings_by_query = defaultdict(list)
    for row in posting_lists.to_pylist():
        postings = PostingList(row, compute_impact)
        for query in row["askers"]:
            postings_by_query[query["query_id"], query["bar"]].append(postings)
    query_ids, hits = [], []
    for (query_id, threshold), query_postings in postings_by_query.items():
        heap = top_k_documents(query_postings, tiebreakers, k, threshold)
        query_ids += [query_id] * len(heap)
        hits += heap
    scores, _, docs = np.array(hits, np.int64).reshape(-1, 3).T
    query_ids = pa.array(query_ids, shard["askers"].type.value_type["query_id"].type)
    return pa.table(
        {"query_id": query_ids, "doc_id": doc_ids.take(docs), "score": scores}
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-shard hits into the top `k` per query. Each task emits only its local top `k`."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _weighted_terms(index: LexicalIndex, terms: DataFrame) -> DataFrame:
    """Add the IDF `weight` to each `query_id` and `term`, dropping terms that cannot score."""
    posting_lists = index.rows.join(terms, "term", "left_semi")
    idf_ratio = float(2 * index.n_docs + 2) / (2 * F.sum("n_docs") + 1)
    weights = posting_lists.groupBy("term").agg(
        floor(1000 * log(idf_ratio)).alias("weight")
    )
    return terms.join(weights.filter("weight > 0"), "term")


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 50,
    ranking: Bm25 = Bm25(),
    *,
    id_column: str = "query_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each query's top `k` hits scoring above 0 as `query_id`, `rank`, `doc_id`, `score`.

    Ranks start at 1, and ties are broken by ascending id, nulls first. Each copy of a duplicated
    document gets its own rank. Each distinct query term counts once, regardless of query length.
    Rows that share an id, including null, form one query with the union of their terms. Queries
    with null text or no indexed terms return no rows, as does any query against an empty index.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for")
    tokens = regexp_extract_all(ascii_lower(text_or_empty(text_column)), lit(TERM), 0)
    terms = queries.select(
        column(id_column).alias("query_id"), explode(tokens).alias("term")
    )
    weighted_terms = stage(
        _weighted_terms(index, stage(terms.distinct(), "query-terms")), "query-weights"
    )
    n_entries = weighted_terms.selectExpr(
        f"greatest(count(*), {k} * count(DISTINCT query_id))"
    ).first()[0]
    n_blocks = n_entries // BLOCK_ENTRIES + 1
    can_broadcast = measure_size_bytes(weighted_terms) <= BROADCAST_BYTES

    schema = StructType().add("query_id", weighted_terms.schema["query_id"].dataType)
    schema.add("doc_id", index.rows.schema["doc_ids"].dataType.elementType).add(
        "score", LongType()
    )
    search_args = k, ranking, index.n_docs, index.n_terms

    def search_shards(shards: DataFrame, query_terms: DataFrame) -> DataFrame:
        block = pmod(xxhash64("query_id"), n_blocks).alias("block")
        query_list = collect_list(struct("query_id", "bar")).alias("askers")
        term_queries = query_terms.groupBy(block, "term", "weight").agg(query_list)
        postings = shards.drop("doc_ids", "lengths")
        postings = postings.join(
            broadcast(term_queries) if can_broadcast else term_queries, "term"
        )
        all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
        documents = shards.filter("term IS NULL").select("shard", "doc_ids", "lengths")
        return (
            postings.drop("term", "n_terms")
            .unionByName(
                documents.withColumn("block", all_blocks), allowMissingColumns=True
            )
            .repartition(get_shuffle_partitions(queries.sparkSession), "shard", "block")
            .groupBy("shard", "block")
            .applyInArrow(lambda shard: _search_shard(shard, *search_args), schema)
        )

    in_first_pass = pmod(xxhash64("shard"), math.isqrt(index.n_shards) + 1) == 0
    initial_hits = search_shards(
        index.rows.filter(in_first_pass), weighted_terms.withColumn("bar", lit(1))
    )
    initial_hits = stage(_merge_top_k(initial_hits, k), "early-hits")
    thresholds = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS asker", "score AS bar"
    )
    query_terms = weighted_terms.join(
        thresholds, expr("query_id <=> asker"), "left"
    ).fillna({"bar": 1})
    return _merge_top_k(
        initial_hits.drop("rank").union(
            search_shards(index.rows.filter(~in_first_pass), query_terms)
        ),
        k,
    )
