"""Candidate pair generation for texts within a small word-level edit distance.

A text that allows k edits is split into more than k disjoint pieces. Each edit affects at most one
piece, so of any k + m pieces, every similar text of equal or shorter length contains m unchanged,
shifted by at most k words (Li, Deng, Wang and Feng, 2011). The rarest pieces serve as blocking
keys, so boilerplate phrases do not pair up long lines. Texts that allow only one edit would have
pieces too short to be selective, so they are indexed by their single-word deletions instead.

Each text has a unique long ID, `form`, and its word `codes`. Texts that share a rare phrase are
paired directly. For a frequent phrase, each text gets a posting (an inverted index entry). A
posting records the preceding phrase in `before`, so two texts that share a long passage are
compared only at its start.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    log2,
    max_by,
    overlay,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flatwise.functions.columns import json_literal
from flatwise.llm.components import follow
from flatwise.llm.sieve import BitmapFilter
from flatwise.llm.word_edits import CODE_BYTES, allowed_edits, symbols
from flatwise.runtime.parallel import get_shuffle_partitions
from flatwise.runtime.storage import delete_staged, stage

# A phrase is rare if it occurs at most this many times.
RARE_COUNT = 4
# A phrase with more postings than this is compared in strips across several tasks. If its probe
# postings alone exceed this limit, the block is first split by the texts' rarest words.
STRIP_SEATS = 512
# Postings that match on any of these keys form a group and are not compared: they are already
# connected, share the preceding phrase or a rarer word, or neither has the phrase as a piece.
_GROUP_KEYS = ("root", "before", "rarer", "only_holds")

# Texts up to this length have their codes inlined in their postings and are compared in the join.
CARRIED_WORDS = 24
# Number of 64-bit parts in each text's bitmap sketch.
_BITMAP_PARTS = 16
_N_CODES = 1 << 8 * CODE_BYTES

# Inputs with more words than this are processed in rounds, freeing disk space after each round.
SINGLE_TURN_WORDS = 1 << 24
_MAX_ROUNDS = 3
_WORDS_PER_TASK = 1 << 21
# Extra bits in a phrase hash, beyond those needed to index every word in the input.
_SPARE_HASH_BITS = 9


class BlockingResult(NamedTuple):
    """Candidate `pairs` from rare phrases, and postings (`seats`) for all other shared phrases."""

    pairs: DataFrame
    seats: DataFrame

    def forms(self) -> DataFrame:
        """Return every `form` that may have a match. The result is not deduplicated."""
        paired = self.pairs.select(explode(array("left", "right")))
        return self.seats.select("form").union(paired)


def _n_words() -> Column:
    return (length("codes") / CODE_BYTES).cast("int")


def _length_band(n_words: Column) -> Column:
    """Return the log2 length band. Two texts are matched only in the shorter text's band."""
    return floor(log2(n_words)).cast("int")


def _piece_width(n_words: Column, min_similarity: float) -> Column:
    max_edits = allowed_edits(n_words, min_similarity)
    return when(max_edits > 1, floor(n_words / (max_edits + 1)).cast("int"))


def _candidate_piece_widths(n_words: Column, min_similarity: float) -> Column:
    """Return the possible piece widths of similar texts of equal or greater length."""
    max_words = floor((n_words + 1e-6) / min_similarity).cast("int")
    widths = transform(
        sequence(n_words, max_words), lambda n: _piece_width(n, min_similarity)
    )
    # These bounds are equal for all but short texts, which avoids enumerating every length.
    min_width = floor(n_words / (n_words * (1 - min_similarity) + 1 + 1e-6))
    max_width = floor(max_words / (max_words * (1 - min_similarity) + 1e-9))
    own_width = _piece_width(n_words, min_similarity)
    has_single_width = (own_width == min_width) & (own_width == max_width)
    return when(has_single_width, array(own_width)).otherwise(array_distinct(widths))


def _phrase_hash(at: Column) -> Column:
    words = col("codes").substr(at * CODE_BYTES + 1, col("width") * CODE_BYTES)
    return xxhash64(words, "band").alias("phrase")


def _pieces(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return a hashed `phrase` per piece and candidate band, with the text's `spare` piece count."""
    n, width = col("n_words"), col("width")
    max_edits = allowed_edits(n, min_similarity)
    return (
        texts.withColumn("n_words", _n_words())
        .filter(max_edits > 1)
        .withColumn("width", _piece_width(n, min_similarity))
        .withColumn("spare", (floor(n / width) - max_edits - 1).cast("int"))
        .withColumn(
            "band", explode(sequence(_length_band(n - max_edits), _length_band(n)))
        )
        .withColumn("at", explode(sequence(lit(0), n - width, width)))
        .select(_phrase_hash(col("at")), "form", "n_words", "band", "at", "spare")
    )


def _windows(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Hash each sliding window that may be a similar text's piece; `is_piece` flags own pieces."""
    n = col("n_words")
    width = col("width")
    at = col("at")
    return (
        texts.withColumn("n_words", _n_words())
        .withColumn("band", _length_band(n))
        .withColumn("width", explode_outer(_candidate_piece_widths(n, min_similarity)))
        .filter(width <= n)
        .withColumn("is_own_width", width.eqNullSafe(_piece_width(n, min_similarity)))
        .withColumn("at", explode(sequence(lit(0), n - width)))
        .withColumn("is_piece", expr("is_own_width AND at % width = 0"))
        .withColumn("before", when(at >= width, _phrase_hash(at - width)))
        .select(_phrase_hash(at), "form", "n_words", "band", "at", "is_piece", "before")
    )


def _single_edit_signatures(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return signatures shared by texts that differ by one word substitution or insertion."""
    n, pos = _n_words(), col("cut")

    def to_posting(phrase: Column, is_piece: bool) -> Column:
        cols = {"phrase": phrase, "form": col("form"), "n_words": n, "at": lit(0)}
        return struct(
            *(v.alias(k) for k, v in cols.items()), lit(is_piece).alias("is_piece")
        )

    variant = overlay("codes", lit(b""), pos * CODE_BYTES + 1, CODE_BYTES)
    deletions = (
        texts.filter(allowed_edits(n, min_similarity) == 1)
        .withColumn("cut", explode(sequence(lit(0), n - 1)))
        .select(
            inline(
                array(
                    to_posting(xxhash64(variant, pos), True),
                    to_posting(xxhash64(variant), False),
                )
            )
        )
    )
    originals = texts.filter(allowed_edits(n + 1, min_similarity) == 1)
    originals = originals.select(inline(array(to_posting(xxhash64("codes"), True))))
    return deletions.union(originals).withColumn("band", lit(0))


def _shared_phrases(pieces: DataFrame, windows: DataFrame, n_tasks: int) -> DataFrame:
    """Return the `count` of each phrase that is a piece of some text and occurs more than once."""
    # Nearly all phrases are unique, so map-side aggregation would only waste memory.
    piece_keys = pieces.select("phrase").repartition(n_tasks, "phrase")
    window_keys = (
        windows.filter("NOT is_piece").select("phrase").repartition(n_tasks, "phrase")
    )
    repeated = (
        piece_keys.groupBy("phrase")
        .agg(count("*").alias("owners"))
        .filter("owners > 1")
    )
    hits = window_keys.join(piece_keys.hint("shuffle_hash"), "phrase", "left_semi")
    counts = repeated.join(
        hits.groupBy("phrase").agg(count("*").alias("hits")), "phrase", "full"
    )
    return counts.selectExpr(
        "phrase", "coalesce(owners, 1) + coalesce(hits, 0) AS count"
    )


def _select_rarest_pieces(
    pieces: DataFrame, counts: DataFrame, min_similarity: float
) -> DataFrame:
    """Drop each text's most frequent shared pieces. A match must contain `needed` of the rest.

    `before` is set only if the preceding piece is also selected and gets a posting.
    """
    text_window = Window.partitionBy("form", "band")
    by_count_desc = text_window.orderBy(desc("count"), "at")
    by_offset = text_window.orderBy("at")
    gap = col("at") - lag("at").over(by_offset)
    is_adjacent = gap == _piece_width(col("n_words"), min_similarity)
    prev_phrase = when(
        is_adjacent & ~lag("is_rare").over(by_offset), lag("phrase").over(by_offset)
    )
    return (
        BitmapFilter(counts.select("phrase"))
        .passing(pieces)
        .join(counts, "phrase")
        .withColumn("needed", expr("1 + (spare + 2) div 4"))
        .withColumn("rank", row_number().over(by_count_desc))
        .filter("rank > spare + 1 - needed")
        .withColumn("is_rare", col("count") <= RARE_COUNT)
        .select(
            "phrase",
            "form",
            "n_words",
            "at",
            "needed",
            "is_rare",
            prev_phrase.alias("before"),
        )
    )


def _match_phrases(
    pieces: DataFrame, windows: DataFrame, n_tasks: int, min_similarity: float
) -> BlockingResult:
    counts = stage(_shared_phrases(pieces, windows, n_tasks), "phrases")
    selected = stage(_select_rarest_pieces(pieces, counts, min_similarity), "pieces")
    cols = ["phrase", "form", "n_words", "at", "before"]
    hits = stage(
        BitmapFilter(selected.select("phrase")).passing(windows).select(*cols),
        "windows",
    )

    posting = expr("struct(form, n_words, at AS first_at, at AS last_at)")
    pairs = (
        selected.filter("is_rare")
        .select("phrase", "needed", posting.alias("one"))
        .join(hits.select("phrase", posting.alias("other")), "phrase")
        .filter("one.form != other.form")
        .filter(
            _passes_length_and_position_filters(
                col("one"), col("other"), min_similarity
            )
        )
        .groupBy(
            col("one.form").alias("left"), col("other.form").alias("right"), "needed"
        )
        .count()
        .filter("count >= needed")
        .select("left", "right")
    )

    common_pieces = selected.filter("NOT is_rare").select(
        *cols, lit(True).alias("is_piece")
    )
    common_keys = common_pieces.select("phrase").distinct()
    common_hits = (
        BitmapFilter(common_keys).passing(hits).join(common_keys, "phrase", "left_semi")
    )
    grouped = common_pieces.union(common_hits.select(*cols, lit(False))).groupBy(
        "phrase", "form", "n_words"
    )
    agg_exprs = (
        "max(is_piece) AS is_piece",
        "min(at) AS first_at",
        "max(at) AS last_at",
        "if(count(before) = count(*) AND min(before) = max(before), min(before), NULL) AS before",
    )
    result = BlockingResult(
        stage(pairs, "rare-pairs"), stage(grouped.agg(*map(expr, agg_exprs)), "seats")
    )
    delete_staged(counts, selected, hits)
    return result


def find_blocking_candidates(texts: DataFrame, min_similarity: float) -> BlockingResult:
    """Find candidates. Any two similar texts are paired or have postings for a piece of either."""
    n_words = texts.select(F.sum(_n_words())).first()[0] or 0
    n_rounds = 1 if n_words <= SINGLE_TURN_WORDS else _MAX_ROUNDS
    n_tasks = max(
        n_words // (n_rounds * _WORDS_PER_TASK),
        get_shuffle_partitions(texts.sparkSession),
    )
    # Shorter hashes reduce shuffle size, and collisions only add candidates.
    n_bits = max(n_words, SINGLE_TURN_WORDS).bit_length() + _SPARE_HASH_BITS

    signatures = _single_edit_signatures(texts, min_similarity)
    signature_pieces = (
        signatures.filter("is_piece").drop("is_piece").withColumn("spare", lit(0))
    )
    pieces = _pieces(texts, min_similarity).unionByName(signature_pieces)
    windows = _windows(texts, min_similarity).unionByName(
        signatures, allowMissingColumns=True
    )

    def select_round(phrases: DataFrame, round_id: int) -> DataFrame:
        df = phrases.filter(col("band") % n_rounds == round_id)
        hash_cols = [name for name in ("phrase", "before") if name in df.columns]
        return df.withColumns(
            {name: shiftrightunsigned(name, 64 - n_bits) for name in hash_cols}
        )

    results = [
        _match_phrases(
            select_round(pieces, round_id),
            select_round(windows, round_id),
            n_tasks,
            min_similarity,
        )
        for round_id in range(n_rounds)
    ]
    return BlockingResult(*(reduce(DataFrame.union, dfs) for dfs in zip(*results)))


def _passes_length_and_position_filters(
    left: Column, right: Column, min_similarity: float
) -> Column:
    """Check that two postings differ in length and position by at most the allowed edits."""
    max_edits = allowed_edits(greatest(left.n_words, right.n_words), min_similarity)
    offset_gap = greatest(left.first_at - right.last_at, right.first_at - left.last_at)
    return (F.abs(left.n_words - right.n_words) <= max_edits) & (
        offset_gap <= max_edits
    )


def pair_with_representatives(postings: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each text with one representative text for each piece it contains.

    These pairs connect a large cluster in linear time.
    """
    packed = postings.withColumn(
        "seat", struct("form", "n_words", "first_at", "last_at")
    )
    representatives = (
        packed.filter("is_piece").groupBy("phrase").agg(F.min("seat").alias("lead"))
    )
    return (
        packed.join(stage(representatives, "leads"), "phrase")
        .filter("seat.form != lead.form")
        .filter(
            _passes_length_and_position_filters(
                col("seat"), col("lead"), min_similarity
            )
        )
        .selectExpr("lead.form AS left", "seat.form AS right")
    )


def _sketches(texts: DataFrame) -> DataFrame:
    """Return each `form` with an XOR bitmap of its words, plus its `codes` if the text is short.

    A substitution flips at most two bits and an insertion flips one, so the Hamming distance
    between two bitmaps gives a lower bound on the edit distance.
    """
    starts = sequence(lit(1), length("codes"), lit(CODE_BYTES))
    bit_expr = (
        f"pmod(hash(substr(codes, at, {CODE_BYTES})), {64 * _BITMAP_PARTS}) AS bit"
    )
    bitmap_parts = (
        expr(
            f"bit_xor(if(bit div 64 = {part}, shiftleft(1L, bit % 64), 0)) AS bits_{part}"
        )
        for part in range(_BITMAP_PARTS)
    )
    return (
        texts.withColumn("carried", when(_n_words() <= CARRIED_WORDS, col("codes")))
        .withColumn("at", explode(starts))
        .selectExpr("form", "carried AS codes", bit_expr)
        .groupBy("form", "codes")
        .agg(*bitmap_parts)
    )


def _rare_words(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the k + 1 rarest words of a `form` allowing k edits, each with the next `rarer` one.

    Two similar texts both list their rarest shared word, since every rarer word costs an edit.
    """
    starts = sequence(lit(1), length("codes"), lit(CODE_BYTES))
    size = lit(CODE_BYTES)
    codes = transform(
        starts, lambda at: F.ascii(symbols(col("codes").substr(at, size)))
    )
    counts_df = texts.select(explode(codes).alias("code")).groupBy("code").count()
    # Only one value per code is collected, regardless of the number of texts.
    counts = [0] * _N_CODES
    for packed in counts_df.select(
        expr(f"collect_list(count * {_N_CODES} + code)")
    ).first()[0]:
        counts[packed % _N_CODES] = packed // _N_CODES
    count_lookup = json_literal(counts, "array<bigint>")
    by_count = sort_array(
        transform(codes, lambda code: count_lookup[code] * _N_CODES + code)
    )
    rarest = array_distinct(
        F.slice(by_count, 1, allowed_edits(_n_words(), min_similarity) + 1)
    )
    return (
        texts.select("form", rarest.alias("words"))
        .selectExpr("*", "posexplode_outer(words) AS (rank, word)")
        .selectExpr("form", "word", "get(words, rank - 1) AS rarer")
    )


def _split_hot_blocks(
    postings: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Split blocks by re-keying each posting on its phrase and each of its text's rarest words."""
    candidate_texts = BitmapFilter(postings.select("form")).passing(texts)
    words = stage(_rare_words(candidate_texts, min_similarity), "rare-words")
    rekeyed = postings.drop("rarer").join(words, "form")
    rekeyed = stage(
        rekeyed.withColumn("phrase", xxhash64("phrase", "word")).drop("word"), "members"
    )
    delete_staged(words)
    return rekeyed


def _group_hashes() -> Column:
    """Hash each of a posting's group keys, preserving nulls. The first key is never null."""
    return array(
        *(when(isnotnull(name), xxhash64(lit(name), name)) for name in _GROUP_KEYS)
    )


def _multi_group_phrases(members: DataFrame) -> DataFrame:
    """Return each `phrase` with postings outside its `largest` group, counted in `n_seekers`."""
    groups = members.select("phrase", posexplode(_group_hashes()).alias("kind", "camp"))
    group_sizes = (
        groups.filter("camp IS NOT NULL").groupBy("phrase", "kind", "camp").count()
    )
    n_postings = expr("sum(if(kind = 0, count, 0))")
    phrases = group_sizes.groupBy("phrase").agg(
        max_by("camp", "count").alias("largest"),
        ceil(n_postings / STRIP_SEATS).alias("n_strips"),
        (n_postings - F.max("count")).alias("n_seekers"),
    )
    return stage(phrases.filter("n_seekers > 0"), "contested")


def _cross_group_members(
    postings: DataFrame, roots: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return postings of multi-group phrases with sketches; `is_seeker` flags the probe side."""
    members = postings.selectExpr(
        "*",
        "form AS root",
        "bigint(NULL) AS rarer",
        "nullif(NOT is_piece, false) AS only_holds",
    )
    members = stage(follow(members, "root", roots), "members")
    blocks = _multi_group_phrases(members)
    is_hot = col("n_seekers") > STRIP_SEATS
    candidates = members.join(blocks.filter(~is_hot), "phrase")
    staged = [members, blocks]
    hot_blocks = blocks.filter(is_hot).select("phrase")
    if not hot_blocks.isEmpty():
        members = _split_hot_blocks(
            members.join(hot_blocks, "phrase"), texts, min_similarity
        )
        blocks = _multi_group_phrases(members)
        candidates = candidates.unionByName(members.join(blocks, "phrase"))
        staged += [members, blocks]

    is_probe = ~array_contains(_group_hashes(), col("largest")).eqNullSafe(True)
    candidates = candidates.withColumn("is_seeker", is_probe).drop(
        "largest", "n_seekers"
    )
    candidates = candidates.join(
        _sketches(BitmapFilter(candidates.select("form")).passing(texts)), "form"
    )
    candidates = stage(candidates, "rivals")
    delete_staged(*staged)
    return candidates


def pairs_between_groups(
    postings: DataFrame, roots: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return all candidate pairs that share a piece and are not yet connected by `roots`.

    Only postings outside a phrase's largest group probe for matches, so there are no comparisons
    within a cluster or past the start of a shared passage. Runtime is quadratic only in the number
    of unconnected texts that share both a piece and one of their rarest words. These are compared
    inside the join, which emits a pair only if the sketches are similar.
    """
    candidates = _cross_group_members(postings, roots, texts, min_similarity)
    candidates = candidates.withColumn("text", symbols(col("codes"))).drop("codes")
    probes = candidates.filter("is_seeker").selectExpr(
        "phrase", "explode(sequence(0, n_strips - 1)) AS strip", "struct(*) AS one"
    )
    targets = candidates.selectExpr(
        "phrase", "pmod(form, n_strips) AS strip", "struct(*) AS other"
    )
    left, right = col("one"), col("other")
    max_edits = allowed_edits(greatest(left.n_words, right.n_words), min_similarity)
    left_is_longer = "if(one.n_words = other.n_words, one.form > other.form, one.n_words > other.n_words)"
    # The piece must come from the longer text, unless a one-word deletion yields the shorter text.
    is_valid_piece = expr(f"if({left_is_longer}, one.is_piece, other.is_piece)") | (
        max_edits == 1
    )
    sketch_distance = F.abs(left.n_words - right.n_words) + sum(
        expr(f"bit_count(one.bits_{part} ^ other.bits_{part})")
        for part in range(_BITMAP_PARTS)
    )
    exceeds_max_edits = (
        call_function("levenshtein", left.text, right.text, max_edits) < 0
    ).eqNullSafe(True)
    return (
        probes.hint("merge")
        .join(targets, ["phrase", "strip"])
        .filter("one.form < other.form OR NOT other.is_seeker")
        .filter(is_valid_piece)
        .filter(
            " AND ".join(
                f"(one.{name} = other.{name}) IS NOT TRUE" for name in _GROUP_KEYS
            )
        )
        .filter(
            _passes_length_and_position_filters(left, right, min_similarity)
            & (sketch_distance <= 2 * max_edits)
            & ~exceeds_max_edits
        )
        .selectExpr("one.form AS left", "other.form AS right")
    )
