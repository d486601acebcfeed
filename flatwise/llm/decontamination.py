"""Detect benchmark contamination with an Aho-Corasick automaton, in one corpus scan with no shuffle.

A word is a run of digits, ASCII letters and non-ASCII characters. Matching ignores ASCII case. A
window is a word n-gram of a benchmark item, or the entire item if it has fewer than n words.

The automaton encodes each word as one hash byte and indexes items in half-window segments. Every
window contains a full segment, so the windows around each match are then verified by 64-bit hash.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from flatwise.functions.columns import column
from flatwise.llm.documents import (
    TERM,
    TERM_BYTES,
    limit_text_batches,
    text_or_empty,
    row_struct,
)
from flatwise.llm.offsets import with_offsets
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import stage

register_pickle_by_value(__name__)

_WORD = re.compile(TERM)

_SPAN = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN)),
    ]
)

# (automaton, sorted window hashes, text index of each window, item id of each text)
Index = tuple[ahocorasick.Automaton, np.ndarray, np.ndarray, list[str]]


@dataclass(frozen=True)
class OverlapRules:
    """Benchmark column names and overlap thresholds for contamination detection."""

    window: int = 13
    # Minimum fraction of a document's words that matching windows must cover.
    min_share: float = 0.05
    item_column: str = "item_id"
    # Text columns, e.g. a question and an answer. Windows never span two columns.
    item_texts: Sequence[str] = ("text",)
    # Bytes of benchmark text per automaton, which uses about eight times as much memory.
    # Larger benchmarks are searched in chunks, with the same result.
    automaton_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.window < 1 or self.automaton_bytes < 1:
            raise ValueError("The window and the automaton's size must be positive")


def _words(text: bytes) -> np.ndarray:
    """Tokenize a text and return the hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, text.translate(TERM_BYTES).split()), np.uint64
    )


def _encode_words(words: np.ndarray) -> str:
    return words.astype(np.uint8).tobytes().decode("latin-1")


def _window_hashes(
    words: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(widths.max(initial=0)):
        mixed = (hashes ^ (hashes >> 29)) * np.uint64(0x9E3779B97F4A7C15)
        np.add(
            mixed,
            words.take(starts + offset, mode="clip"),
            out=hashes,
            where=offset < widths,
        )
    return hashes


def _build_index(items: Iterable[tuple[str, bytes]], window: int) -> Index:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    item_ids = []
    texts = []
    for item_id, text in items:
        if symbols := _encode_words(words := _words(text)):
            segment_length = (window + 1) // 2 if len(words) >= window else len(words)
            for start in range(0, len(words) - segment_length + 1, segment_length):
                automaton.add_word(symbols[start : start + segment_length])
            item_ids.append(item_id)
            texts.append(words)
    automaton.make_automaton()

    lengths = np.array([len(words) for words in texts], np.int32)
    widths = np.minimum(lengths, window)
    text_ids = np.arange(len(texts), dtype=np.int32).repeat(lengths - widths + 1)
    starts = np.arange(len(text_ids)) + ((widths - 1).cumsum() - (widths - 1))[text_ids]
    hashes = _window_hashes(
        np.concatenate([_words(b""), *texts]), starts, widths[text_ids]
    )
    order = hashes.argsort()
    return automaton, hashes[order], text_ids[order], item_ids


def _find_window_matches(
    words: np.ndarray, index: Index, window: int
) -> tuple[Iterator, Iterator[str]]:
    """Return the (start, end) word ranges of benchmark windows in `words`, and their item ids."""
    automaton, index_hashes, text_ids, item_ids = index
    if not (matches := item_ids and list(automaton.iter(_encode_words(words)))):
        return iter(()), iter(())
    match_ends, match_lengths = np.array(matches).T
    candidates = np.unique(match_ends[:, None] - np.arange(window))
    candidates = candidates[(candidates >= 0) & (candidates <= len(words) - window)]
    starts = np.concatenate([match_ends + 1 - match_lengths, candidates])
    widths = np.concatenate([match_lengths, np.full(len(candidates), window)])

    hashes = _window_hashes(words, starts, widths)
    lower = index_hashes.searchsorted(hashes)
    upper = index_hashes.searchsorted(hashes, side="right")
    hits = np.flatnonzero(lower < upper)
    index_ranges = {*zip(lower[hits].tolist(), upper[hits].tolist())}
    matched_ids = (
        item_ids[i] for lo, hi in index_ranges for i in text_ids[lo:hi].tolist()
    )
    return zip(starts[hits].tolist(), (starts + widths)[hits].tolist()), matched_ids


def _merge_spans(
    text: bytes, ranges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their code point offsets in `text`."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    if not merged:
        return []
    word_spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    return [
        (start, end, word_spans[start][0], word_spans[end - 1][1])
        for start, end in merged
    ]


def _scan_text(
    text: bytes, prior_findings: dict | None, index: Index, window: int
) -> tuple:
    """Scan one text and merge its findings with those from earlier benchmark chunks."""
    words = _words(text)
    ranges, item_ids = map(set, _find_window_matches(words, index, window))
    if prior_findings:
        ranges.update(
            (span["first_word"], span["end_word"]) for span in prior_findings["spans"]
        )
        item_ids.update(prior_findings["item_ids"])
    spans = _merge_spans(text, ranges)
    return (
        len(words),
        sum(end - start for start, end, _, _ in spans),
        sorted(item_ids),
        spans,
    )


def _scan_benchmark_chunk(
    df: DataFrame, items: DataFrame, text_column: str, window: int
) -> DataFrame:
    """Update `findings` with matches against `items`, which must be small enough to collect."""
    texts = ((item.item_id, bytes(item.text)) for item in items.collect())
    index = df.sparkSession.sparkContext.broadcast(_build_index(texts, window))

    @arrow_udf(from_arrow_type(_FINDINGS))
    def scan_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts, findings.to_pylist())
        results = [
            _scan_text(text.as_py(), prior, index.value, window)
            for text, prior in pairs
        ]
        return pa.array(results, _FINDINGS)

    text = coalesce(col("row")[text_column], lit("")).cast("binary")
    return df.withColumn("findings", scan_batch(text, "findings"))


def _parts(items: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks, each exceeding `automaton_bytes` by less than one text."""
    size = octet_length("text")
    total_bytes = items.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= automaton_bytes:
        return [items]
    bucket = pmod(xxhash64("text"), 1024)
    keyed = items.withColumn("benchmark", lit(0))
    offsets = stage(
        with_offsets(keyed, size, "benchmark", bucket, ["item_id", "text"]), "items"
    )
    starts = range(0, total_bytes, automaton_bytes)
    return [
        offsets.where(col("offset").between(start, start + automaton_bytes - 1))
        for start in starts
    ]


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules, text_column: str
) -> DataFrame:
    """Return each row of `docs` as a `row` struct with its contamination `findings`."""
    limit_text_batches(docs.sparkSession)
    item_id = coalesce(column(rules.item_column).cast("string"), lit(""))
    texts = array(*(text_or_empty(name).cast("binary") for name in rules.item_texts))
    items = benchmark.select(item_id.alias("item_id"), explode(texts).alias("text"))
    first_chunk, *other_chunks = _parts(
        items.where(length("text") > 0), rules.automaton_bytes
    )

    df = docs.select(
        row_struct(), lit(None).cast(from_arrow_type(_FINDINGS)).alias("findings")
    )
    df = _scan_benchmark_chunk(df, first_chunk, text_column, rules.window)
    for chunk in other_chunks:
        # Stage between chunks so that an executor holds only one automaton in memory at a time.
        df = _scan_benchmark_chunk(
            stage(df, "findings"), chunk, text_column, rules.window
        )
    return df


def _is_contaminated(rules: OverlapRules) -> Column:
    overlap_ratio = try_divide("findings.n_hit", "findings.n_words")
    return (col("findings.n_hit") > 0) & (overlap_ratio >= rules.min_share)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: OverlapRules = OverlapRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row with the overlap between its text and the benchmark.

    Adds or overwrites these columns: `n_words`; `n_hit`, the number of words in matching windows;
    `item_ids`, sorted as strings; `spans`, the matched passages as word and code point offsets into
    the original text, with exclusive ends; and `contaminated`.

    Each row is evaluated independently on its full text, so ids, ties and duplicates have no effect.
    Null and empty texts have no words and are never contaminated. Items without words match nothing,
    duplicate items count once, and a null item id is treated as an empty string. An empty benchmark
    flags no rows, and empty input returns no rows.
    """
    annotated = col("row")
    for name in _FINDINGS.names:
        annotated = annotated.withField(name, col("findings")[name])
    annotated = annotated.withField("contaminated", _is_contaminated(rules)).alias(
        "row"
    )
    return (
        _with_findings(docs, benchmark, rules, text_column)
        .select(annotated)
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: OverlapRules = OverlapRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, returning only the input columns."""
    df = _with_findings(docs, benchmark, rules, text_column)
    return df.where(~_is_contaminated(rules)).select("row.*")
