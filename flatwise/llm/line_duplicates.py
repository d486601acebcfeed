"""Remove exact and near-duplicate lines across a corpus.

Each line is normalised to its lowercase words, which are runs of letters and digits. Two lines are
linked when their word-level edit distance is small. Only the first occurrence in each connected
component is kept.

SimHashes that match on a pigeonhole block generate the closest candidate pairs. Changing one word
in a short line can flip many SimHash bits, so `shared_pieces` supplies the remaining candidates and
no link is missed. Every link is verified against the actual words of both lines.

An occurrence is identified by its `place`: its document key and line number.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from flatwise.functions.columns import column, quoted
from flatwise.llm.components import connected_components, follow
from flatwise.llm.documents import document_key, row_struct
from flatwise.llm.shared_pieces import (
    find_blocking_candidates,
    pairs_between_groups,
    pair_with_representatives,
)
from flatwise.llm.sieve import BitmapFilter
from flatwise.llm.simhash import BITS, near_pairs, simhashes
from flatwise.llm.word_edits import (
    CODE_BYTES,
    are_similar,
    cannot_be_similar,
    have_collision_free_codes,
    may_be_similar,
    bigram_bitmaps,
    word_codes,
)
from flatwise.runtime.session import session_settings
from flatwise.runtime.storage import delete_staged, stage

_WORD = r"[\p{L}\p{N}\p{M}]+"

# Each step stages its output, so Spark can clean up the shuffle files straight away.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LineSimilarityRules:
    """Thresholds for linking two lines as near-duplicates."""

    # Similarity is 1 - (word edit distance / word count of the longer line).
    min_similarity: float = 0.8
    # Maximum SimHash Hamming distance for a candidate pair. Does not affect the result.
    max_distance: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS or not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"The distance must be under {BITS} and the similarity in (0, 1]"
            )


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Explode documents into one row per `line`, with its position in `place`."""
    texts = docs.select(
        document_key(id_column, text_column), column(text_column).alias("text")
    )
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.selectExpr("struct(document, line_no) AS place", "line")


def _words(line: str) -> Column:
    return regexp_extract_all(lower(line), lit(_WORD), 0)


def _pairs_by_simhash(forms: DataFrame, max_distance: int) -> DataFrame:
    """Pair each normalised line (`form`) with the representative of the lowest nearby SimHash."""
    starts = sequence(lit(1), length("codes"), lit(CODE_BYTES))
    words = transform(
        starts, lambda pos: xxhash64(col("codes").substr(pos, lit(CODE_BYTES)))
    )
    fingerprints = stage(simhashes(forms, ["form"], words), "fingerprints")
    representatives = stage(
        fingerprints.groupBy("simhash").agg(F.min("form").alias("left")), "firsts"
    )
    neighbours = (
        near_pairs(representatives, max_distance)
        .groupBy("right")
        .agg(F.min("left").alias("near"))
    )
    joined = fingerprints.join(
        neighbours.withColumnRenamed("right", "simhash"), "simhash", "left"
    )
    lookup_keys = joined.selectExpr(
        "coalesce(near, simhash) AS simhash", "form AS right"
    )
    pairs = stage(
        lookup_keys.join(representatives, "simhash")
        .filter("left != right")
        .drop("simhash"),
        "near",
    )
    delete_staged(fingerprints, representatives)
    return pairs


def _join_pair_attributes(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    """Join a two-column lookup table to both sides of each pair as `of_left` and `of_right`."""
    for side in ("left", "right"):
        pairs = pairs.join(forms.toDF(side, f"of_{side}"), side)
    return pairs


def _endpoint_filter(pairs: DataFrame) -> BitmapFilter:
    return BitmapFilter(pairs.select(explode(array("left", "right")).alias("form")))


def _filter_candidate_pairs(
    pairs: DataFrame, forms: DataFrame, threshold: float
) -> DataFrame:
    """Keep pairs with similar word codes, pruning by bigram bitmap before computing edit distance."""
    forms = _endpoint_filter(pairs).passing(forms)
    sketches = forms.join(bigram_bitmaps(forms), "form", "left")
    sketches = stage(
        sketches.selectExpr("form", "struct(codes, bitmap) AS sketch"), "sketches"
    )
    left, right = col("of_left"), col("of_right")
    has_similar_codes = may_be_similar(left.codes, right.codes, threshold)
    is_candidate = when(cannot_be_similar(left, right, threshold), False).otherwise(
        has_similar_codes
    )
    candidates = (
        _join_pair_attributes(pairs, sketches)
        .filter(is_candidate)
        .select("left", "right")
    )
    candidates = stage(candidates, "likely")
    delete_staged(sketches)
    return candidates


def _verify_pairs(
    pairs: DataFrame,
    lines: DataFrame,
    occurrences: DataFrame,
    forms: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the pairs of forms that meet `threshold`. Only lines with similar codes are reread."""
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    distinct_pairs = stage(pairs.select(*endpoints).distinct(), "pairs")
    pair_args = col("of_left"), col("of_right"), threshold
    candidates = _filter_candidate_pairs(distinct_pairs, forms, threshold)
    delete_staged(distinct_pairs)
    if candidates.isEmpty():
        return candidates

    positions = (
        _endpoint_filter(candidates)
        .passing(occurrences)
        .groupBy("form")
        .agg(F.min("place").alias("place"))
    )
    line_words = (
        BitmapFilter(positions.select("place"))
        .passing(lines)
        .select(_words("line").alias("words"))
    )
    hashes = transform("words", lambda word: xxhash64(word)).alias("hashes")
    word_hashes = line_words.select(
        xxhash64("words").alias("form"), hashes
    ).dropDuplicates(["form"])
    word_hashes = stage(word_hashes, "spelled")
    is_link = when(have_collision_free_codes(*pair_args[:2]), True).otherwise(
        are_similar(*pair_args)
    )
    links = (
        _join_pair_attributes(candidates, word_hashes)
        .filter(is_link)
        .select("left", "right")
    )
    links = stage(links, "line-links")
    delete_staged(candidates, word_hashes)
    return links


def _find_duplicate_positions(
    lines: DataFrame, rules: LineSimilarityRules
) -> DataFrame:
    """Return the position (`place`) of each duplicate line and the `first` position in its group."""
    line_words = lines.filter(col("line").rlike(_WORD)).select(
        "place", _words("line").alias("words")
    )
    form = xxhash64("words").alias("form")
    codes = word_codes(col("words")).alias("codes")
    threshold = rules.min_similarity
    with session_settings(lines.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        occurrences = stage(line_words.select("place", form, codes), "lines")
        duplicate_forms = (
            occurrences.groupBy("form").count().filter("count > 1").select("form")
        )
        duplicate_forms = stage(duplicate_forms, "forms")
        key_filter = BitmapFilter(duplicate_forms)
        encoded = occurrences.drop("place")
        forms = key_filter.rest(encoded).union(
            stage(key_filter.passing(encoded).distinct(), "wordings")
        )
        blocking = find_blocking_candidates(forms, threshold)
        # A form with no blocking candidates cannot be linked, so it needs no fingerprint.
        forms, block_members = (
            stage(BitmapFilter(blocking.forms()).passing(forms), "wordings"),
            blocking.seats,
        )
        corpus = lines, occurrences, forms

        simhash_pairs = _pairs_by_simhash(forms, rules.max_distance)
        pairs = simhash_pairs.unionByName(blocking.pairs).unionByName(
            pair_with_representatives(block_members, threshold)
        )
        roots = connected_components(_verify_pairs(pairs, *corpus, threshold))
        links = _verify_pairs(
            pairs_between_groups(block_members, roots, forms, threshold),
            *corpus,
            threshold,
        )
        if not links.isEmpty():
            roots = connected_components(links.union(roots.select("root", "node")))
        delete_staged(simhash_pairs, forms, *blocking)

        linked_forms = roots.select(explode(array("node", "root")))
        candidates = BitmapFilter(duplicate_forms.union(linked_forms)).passing(
            occurrences.drop("codes")
        )
        grouped = stage(follow(candidates, "form", roots).distinct(), "suspects")
        # Stage the first positions so that AQE can split the skewed join for a very common line.
        first_positions = stage(
            grouped.groupBy("form").agg(F.min("place").alias("first")), "firsts"
        )
        delete_staged(occurrences)
    return grouped.join(first_positions, "form").filter("place != first")


def repeated_lines(
    docs: DataFrame,
    rules: LineSimilarityRules = LineSimilarityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Map each line that `drop_repeated_lines` removes to the one kept. Line numbers start at 0."""
    return _find_duplicate_positions(
        _lines(docs, id_column, text_column), rules
    ).selectExpr(
        "place.document.id AS doc_id",
        "place.line_no",
        "first.document.id AS keep_doc_id",
        "first.line_no AS keep_line_no",
    )


def drop_repeated_lines(
    docs: DataFrame,
    rules: LineSimilarityRules = LineSimilarityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each row's text and report the count in `n_lines_removed`.

    The first occurrence is kept, ordered by id (nulls first) and then by line position. Lines are
    split on line feeds and compared in full. Lines without words are always kept, so null and empty
    texts are unchanged. Rows with the same id and text are one document and get the same result.
    Empty input returns no rows. Other columns pass through, but an existing `n_lines_removed` is
    overwritten.
    """
    duplicates = _find_duplicate_positions(_lines(docs, id_column, text_column), rules)
    removals = duplicates.groupBy("place.document").agg(
        collect_list("place.line_no").alias("cut")
    )
    removals = stage(removals, "cuts")

    key_filter = BitmapFilter(removals.select("document"))
    df = docs.select(row_struct(), document_key(id_column, text_column))
    affected = key_filter.passing(df).join(removals, "document", "left")
    df = affected.unionByName(key_filter.rest(df), allowMissingColumns=True)

    text = col("row")[text_column]
    has_removals = col("cut").isNotNull()
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "cut")
    deduped_text = array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n")
    cleaned_row = (
        col("row")
        .withField(
            quoted(text_column), when(has_removals, deduped_text).otherwise(text)
        )
        .withField("n_lines_removed", when(has_removals, size("cut")).otherwise(0))
    )
    split_df = df.withColumn("lines", when(has_removals, split(text, "\n")))
    return split_df.select(cleaned_row.alias("row")).select("row.*")
