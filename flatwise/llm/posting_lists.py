"""An inverted index stored as a Parquet table, with block-compressed posting lists.

Documents are sharded within their input partitions, so no text is shuffled. Each shard numbers its
documents by ascending length and has one row per term plus one row of document metadata.

Posting lists are varint-encoded pairs of document number delta and term frequency. Each block also
has skip data (its last document and end byte offset) and peaks: postings whose term frequency
exceeds that of every shorter document in the block. A block's maximum score always comes from a
peak, regardless of corpus statistics and ranking parameters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from flatwise.functions.columns import column
from flatwise.llm.documents import TERM_BYTES, limit_text_batches, text_or_empty
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import scratch_path

register_pickle_by_value(__name__)

BLOCK_POSTINGS = 128
# Input bytes per shard. A task holds a shard's postings in memory while building or searching it.
SHARD_BYTES = 32 << 20


class _TermCounts(NamedTuple):
    """Postings for a batch of documents. `term` is an index into `vocabulary`."""

    doc_ids: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    term: np.ndarray
    doc: np.ndarray
    count: np.ndarray


def encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers below 2**31 as LEB128. Return the bytes and each value's end offset."""
    sizes = sum((numbers >= 1 << shift for shift in (7, 14, 21, 28)), np.uint8(1))
    ends = sizes.cumsum(dtype=np.int32)
    encoded = np.empty(ends[-1], np.uint8)
    offsets = ends - sizes
    while len(numbers):
        has_more = numbers > 127
        encoded[offsets] = numbers & 127 | has_more.view(np.uint8) << 7
        numbers, offsets = numbers[has_more] >> 7, offsets[has_more] + 1
    return encoded, ends


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by `encode_varints`."""
    ends = np.flatnonzero(encoded < 128) + 1
    if len(ends) == len(encoded):
        return encoded.astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    byte_positions = np.arange(len(encoded)) - starts.repeat(ends - starts)
    return np.add.reduceat((encoded & 127) << 7 * byte_positions, starts)


def _count_terms(batch: pa.RecordBatch) -> _TermCounts:
    texts = [text.translate(TERM_BYTES).strip() for text in batch["text"].to_pylist()]
    doc_ids = batch["doc_id"].filter(pa.array(map(bool, texts), pa.bool_()))
    term_lists = pc.ascii_split_whitespace(
        pa.array(filter(None, texts), pa.binary()).view(pa.string())
    )
    terms = term_lists.flatten().dictionary_encode()
    lengths = np.diff(term_lists.offsets)
    keys = terms.indices.to_numpy().astype(np.int64) << 32 | np.arange(
        len(term_lists)
    ).repeat(lengths)
    keys, counts = np.unique(keys, return_counts=True)
    postings = (array.astype(np.int32) for array in (keys >> 32, keys, counts))
    return _TermCounts(doc_ids, lengths, terms.dictionary, *postings)


def _merge_counts(batches: Sequence[_TermCounts]) -> _TermCounts:
    """Merge batches, sorting documents by ascending length and postings by term and document."""
    lengths = np.concatenate([batch.lengths for batch in batches])
    length_order = lengths.argsort(kind="stable")
    terms = pa.concat_arrays(
        [batch.vocabulary for batch in batches]
    ).dictionary_encode()
    term_maps = np.split(
        terms.indices.to_numpy(), np.cumsum([len(b.vocabulary) for b in batches])
    )
    doc_maps = np.split(
        length_order.argsort(), np.cumsum([len(b.lengths) for b in batches])
    )
    term = np.concatenate(
        [mapping[batch.term] for mapping, batch in zip(term_maps, batches)]
    )
    doc = np.concatenate(
        [mapping[batch.doc] for mapping, batch in zip(doc_maps, batches)],
        dtype=np.int32,
    )
    order = (term.astype(np.int64) << 32 | doc).argsort()
    postings = (
        term[order],
        doc[order],
        np.concatenate([batch.count for batch in batches])[order],
    )
    doc_ids = pa.concat_arrays([batch.doc_ids for batch in batches]).take(length_order)
    return _TermCounts(doc_ids, lengths[length_order], terms.dictionary, *postings)


def _split_to_binary_array(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow binary array at the exclusive row offsets in `ends`."""
    offsets = np.concatenate([[0], ends * values[0].nbytes], dtype=np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers)


def _build_posting_lists(counts: _TermCounts) -> pa.Table:
    """Build one row per term with its encoded postings, block skip data and peaks."""
    term = counts.term
    doc = counts.doc
    term_freq = counts.count
    doc_freqs = np.bincount(term)
    ends = doc_freqs.cumsum()
    position = (
        np.arange(len(term), dtype=np.int32) - (ends - doc_freqs).astype(np.int32)[term]
    )
    doc_delta = np.where(position == 0, doc, doc - np.roll(doc, 1))
    encoded, byte_ends = encode_varints(np.column_stack([doc_delta, term_freq]).ravel())
    byte_ends = byte_ends[1::2]
    list_starts = np.concatenate([[0], byte_ends[ends - 1]], dtype=np.int32)

    is_block_start = position % BLOCK_POSTINGS == 0
    last_indices = np.flatnonzero(np.roll(is_block_start, -1))
    blocks = np.column_stack(
        [doc[last_indices], byte_ends[last_indices] - list_starts[term[last_indices]]]
    )
    running_max = np.maximum.accumulate(is_block_start.cumsum() << 32 | term_freq)
    peaks = np.flatnonzero(np.diff(running_max, prepend=0))
    return pa.table(
        {
            "term": counts.vocabulary,
            "n_docs": doc_freqs,
            "postings": _split_to_binary_array(encoded, list_starts[1:]),
            "blocks": _split_to_binary_array(blocks, last_indices.searchsorted(ends)),
            "peaks": _split_to_binary_array(
                np.column_stack([doc[peaks], term_freq[peaks]]),
                peaks.searchsorted(ends),
            ),
        }
    )


def _build_shard_table(batches: Sequence[_TermCounts], shard_id: int) -> pa.Table:
    """Build a shard's table: one document metadata row with a null `term`, and one row per term."""
    counts = _merge_counts(batches)
    doc_metadata = {
        "doc_ids": pa.ListArray.from_arrays([0, len(counts.doc_ids)], counts.doc_ids),
        "lengths": [counts.lengths],
        "n_terms": [counts.lengths.sum()],
        "n_docs": [len(counts.lengths)],
    }
    table = pa.concat_tables(
        [pa.table(doc_metadata), _build_posting_lists(counts)],
        promote_options="default",
    )
    return table.append_column("shard", pa.repeat(shard_id, len(table)))


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[_TermCounts]]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        counts = _count_terms(batch)
        if len(counts.lengths):
            buffered = [*buffered, counts]
            buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_bytes >= shard_bytes:
            yield buffered
            buffered, buffered_bytes = [], 0
    if buffered:
        yield buffered


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted index with its counts of shards, non-empty documents and term occurrences."""

    rows: DataFrame
    n_shards: int
    n_docs: int
    n_terms: int

    @classmethod
    def of(cls, index_df: DataFrame) -> "LexicalIndex":
        """Create an index from a table written by `build_index`."""
        totals = index_df.filter("term IS NULL").selectExpr(
            "count(*)", "sum(n_docs)", "sum(n_terms)"
        )
        return cls(index_df, *(total or 0 for total in totals.first()))


def build_index(
    docs: DataFrame,
    path: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> LexicalIndex:
    """Index all terms in one scan, writing to a new directory at `path` or to a scratch directory.

    Terms are sequences of digits, ASCII letters and non-ASCII characters; only ASCII letters are
    case-folded. Every row is a document, even if its id is null or duplicated. Null texts and texts
    without terms are skipped, long texts are not truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)
    texts = docs.select(
        column(id_column).alias("doc_id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, counts in enumerate(
            _group_into_shards(batches, shard_bytes), first_shard_id
        ):
            yield from _build_shard_table(counts, shard_id).to_batches()

    base_schema = StructType.fromDDL(
        "lengths array<int>, n_terms long, n_docs long, term string, "
        "postings binary, blocks binary, peaks binary, shard long"
    )
    id_schema = StructType().add("doc_ids", ArrayType(texts.schema["doc_id"].dataType))
    index_df = texts.mapInArrow(index_partition, StructType([*id_schema, *base_schema]))
    path = path or scratch_path(spark, "lexical-index")
    index_df.write.parquet(path)
    return LexicalIndex.of(spark.read.schema(index_df.schema).parquet(path))
