"""Detect and collapse consecutively repeated passages, as seen in looping model output and spam.

Words are split on ASCII whitespace and compared exactly. A run is a maximal span of words with a
minimal period q, meaning that words q positions apart are identical. Each text is processed
map-side, without a shuffle, in O(n log n) time regardless of the period.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from flatwise.llm.documents import limit_text_batches, text_or_empty, row_struct
from flatwise.llm.synchronising_sets import MIN_REPEATS, find_all_runs, coverage_mask
from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_FINDINGS = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN), "collapsed": pa.string()}
)


@dataclass(frozen=True)
class RunRules:
    """Minimum run length, in repeats and in words."""

    min_repeats: float = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < MIN_REPEATS:
            raise ValueError(
                f"Runs of fewer than {MIN_REPEATS} repeats could be missed"
            )


def _find_runs_in_batch(
    texts: pa.Array, min_repeats: float, min_words: int
) -> pa.StructArray:
    """Return the word count, runs and collapsed text for each text. Texts must be non-null."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # A blank text splits into one empty word, which forms no run and joins back to an empty string.
    word_lists = pc.ascii_split_whitespace(trimmed)
    longest_first = np.argsort(-pc.list_value_length(word_lists).to_numpy())
    word_lists = word_lists.take(longest_first)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)

    all_runs = find_all_runs(
        words.dictionary_encode().indices.to_numpy(), np.diff(offsets)
    )
    meets_min_length = all_runs[:, 1] - all_runs[:, 0] >= np.maximum(
        min_repeats * all_runs[:, 2], min_words
    )
    starts, ends, periods = all_runs[meets_min_length].T
    text_starts = offsets[offsets.searchsorted(starts, side="right") - 1]
    runs = pa.StructArray.from_arrays(
        [starts - text_starts, ends - starts, periods], type=_RUN
    )

    kept_indices = np.flatnonzero(~coverage_mask(starts + periods, ends, len(words)))
    kept_words = pa.ListArray.from_arrays(
        kept_indices.searchsorted(offsets), words.take(kept_indices)
    )
    result_arrays = [
        np.diff(offsets) * (pc.binary_length(trimmed).to_numpy() > 0)[longest_first],
        pa.ListArray.from_arrays(starts.searchsorted(offsets), runs),
        pc.binary_join(kept_words, pa.scalar(" ", words.type)).cast(pa.string()),
    ]
    return pa.StructArray.from_arrays(result_arrays, type=_FINDINGS).take(
        longest_first.argsort()
    )


def find_periodic_runs(
    docs: DataFrame, rules: RunRules = RunRules(), *, text_column: str = "text"
) -> DataFrame:
    """Annotate each row with the periodic runs in its text and the text with repeats removed.

    Adds or overwrites these columns: `n_words`; `runs`, each with a zero-based `start`, a `length`
    and a `period` in words, sorted by start and then period; and `collapsed`, the words left after
    removing everything past the first period of each run, joined by single spaces.

    Rows are processed independently and without truncation, so ids and duplicate rows have no
    effect. Overlapping, nested and equal-length runs are all reported. Null and blank texts have no
    words or runs and collapse to an empty string. Empty input returns no rows. Other columns pass
    through.
    """
    limit_text_batches(docs.sparkSession)
    thresholds = rules.min_repeats, rules.min_words

    @arrow_udf(from_arrow_type(_FINDINGS))
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        return _find_runs_in_batch(texts, *thresholds)

    annotated_row = col("row")
    for name in _FINDINGS.names:
        annotated_row = annotated_row.withField(name, col("findings")[name])
    with_runs = docs.select(
        row_struct(), find_runs_udf(text_or_empty(text_column)).alias("findings")
    )
    return with_runs.select(annotated_row.alias("row")).select("row.*")
