"""Predefined corpus jobs over a directory of Parquet tables.

The directory contains `documents`, `labels`, `benchmark`, `pages`, `conversations` and
`embeddings`. Most jobs return counts and digests instead of full text, so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from flatwise.functions.columns import literal_array
from flatwise.llm.chat_template import ChatTemplate
from flatwise.llm.decontamination import find_contamination
from flatwise.llm.documents import ascii_lower, document_key, text_or_empty
from flatwise.llm.embedding_duplicates import embedding_duplicates
from flatwise.llm.exact_duplicates import exact_duplicates
from flatwise.llm.lexical_search import search
from flatwise.llm.line_duplicates import drop_repeated_lines
from flatwise.llm.mixing import MixPlan, MixRules, mix_sources, round_robin_weights
from flatwise.llm.near_duplicates import near_duplicates
from flatwise.llm.periodic_runs import find_periodic_runs
from flatwise.llm.posting_lists import build_index
from flatwise.llm.quality import QualityModel, fit_quality_model
from flatwise.llm.reply_trees import turns_to_messages, format_reply_trees
from flatwise.llm.secret_scan import KNOWN_SECRET_PATTERNS, LONG_TOKEN, find_secrets
from flatwise.llm.sharding import assign_shards
from flatwise.llm.warc_reader import read_warc, resolve_revisits
from flatwise.llm.warc_writer import write_warc
from flatwise.queries.tables import read
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.runtime.storage import scratch_path, stage

SOURCE_WEIGHTS = (5, 2, 1)
MIX_RULES = MixRules(volume=1.5, max_passes=2)
N_SHARDS = 40
# Storage size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16
MIN_QUALITY = 0.7
HITS_PER_ITEM = 50


def _is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set, excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix 1.5 times the size of `docs`, with at most two passes per source."""
    return mix_sources(docs, round_robin_weights(*SOURCE_WEIGHTS), MIX_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its slots."""
    usage = plan_training_mix(read(spark, data_dir, "documents")).usage()
    return usage.selectExpr(
        *(
            "document.id AS doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "document.source",
        ),
        "array_join(cast(slots AS array<string>), ',') AS slots",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    docs = repartition_small_scan(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_contamination(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`.

    Also returns counts and a digest of the matches for known patterns.
    """
    docs = read(spark, data_dir, "documents")
    kinds = [pattern.kind for pattern in KNOWN_SECRET_PATTERNS]
    precedence = array_position(literal_array([*kinds, LONG_TOKEN.kind]), col("kind"))
    span = struct(
        "start", precedence, concat_ws(":", "kind", "start", "end").alias("text")
    )
    counts = {f"n_{kind}": count_if(col("kind") == kind) for kind in kinds}

    def concat_sorted_spans(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans)).text, ",")

    secrets_by_doc = (
        find_secrets(docs)
        .groupBy("document")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            concat_sorted_spans(when(col("kind").isin(kinds), span)).alias("known"),
            concat_sorted_spans(span).alias("spans"),
        )
    )
    return (
        docs.select("doc_id", document_key("doc_id", "text"))
        .join(secrets_by_doc, "document", "left")
        .fillna({**dict.fromkeys(counts, 0), "known": "", "spans": ""})
        .select("doc_id", *counts, sha2("known", 256).alias("base_sha256"), "spans")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest id among its exact duplicates, ignoring ASCII case."""
    digest = sha2(ascii_lower(text_or_empty("text")), 256).alias("text_sha256")
    docs = read(spark, data_dir, "documents").select("doc_id", "text", digest)
    return exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. `law` records that shards are balanced by row count."""
    content = text_or_empty("text").cast("binary")
    docs = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(docs, N_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the `MIN_QUALITY` threshold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    score = train_quality_model(docs, read(spark, data_dir, "labels")).score()
    scored = repartition_small_scan(docs).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    docs = repartition_small_scan(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return near_duplicates(docs, count_links=False)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    return drop_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    path = scratch_path(spark, "archive")
    write_warc(read(spark, data_dir, "pages"), path)
    metadata = read_warc(spark, path).select(
        "record_id",
        "record_type",
        "refers_to",
        col("page_id").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    staged_metadata = stage(metadata, "pages")
    records = resolve_revisits(
        staged_metadata, "page_id", "payload_bytes", "payload_digest"
    )
    return records.select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text in the loss spans."""
    template = ChatTemplate()
    formatted = col("formatted")
    parsed = format_reply_trees(turns_to_messages(turns), template).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        array_join(template.texts_under(formatted, col("loss_spans")), "").alias(
            "loss"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's longest periodic run, with digests of all runs and the collapsed text."""
    sortable_runs = transform(
        "runs", lambda run: struct(-run.length, run.start, run.alias("run"))
    )
    lines = expr(
        r"transform(runs, r -> r.start || ',' || r.length || ',' || r.period || '\n')"
    )
    docs_with_runs = find_periodic_runs(docs).withColumn(
        "longest", array_min(sortable_runs).run
    )
    return docs_with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = build_index(
        repartition_small_scan(
            read(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    hits = search(
        index, read(spark, data_dir, "benchmark"), HITS_PER_ITEM, id_column="item_id"
    )
    return hits.withColumnRenamed("query_id", "item_id")


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_duplicates(
        read(spark, data_dir, "embeddings"), label_column="label"
    )
