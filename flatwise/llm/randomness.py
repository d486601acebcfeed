"""Statistical tests that distinguish random strings, such as keys, from long natural tokens.

A token's encoding is the smallest common alphabet that contains all its symbols. If the symbols
are drawn uniformly from that alphabet, the combined test statistic stays small at any token
length. For natural tokens (words, names and paths) it grows with length. The null hypothesis is
that a token is natural, so rejecting it flags a secret. The null distribution for each encoding
and length is estimated from decoys, which are synthetic natural tokens.
"""

import re
import string
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    cbrt,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    nvl,
    octet_length,
    position,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from flatwise.functions.columns import json_literal, literal_array
from flatwise.llm.decoys import STYLE_TYPE, generate_decoy, natural_token_style
from flatwise.runtime.storage import stage

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Common key encodings, smallest alphabet first. Each alphabet's symbols are ordered by value.
ALPHABETS = {
    "hex": _DIGITS + "abcdef",
    "upper hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_CHAR_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")

_ENCODING_TYPE = "struct<name:string,alphabet:string,shares:array<double>>"

# Number of decoys per encoding and length. Tokens over the maximum length are compared with the
# longest decoys. This is conservative, since those score lower than longer natural tokens would.
N_DECOYS = 2000
MAX_DECOY_LENGTH = 128

# P-values are rounded up to a grid of z-scores, so they can be ranked by counts without a global sort.
_STEPS_PER_UNIT = 20
_LAST_STEP = 10 * _STEPS_PER_UNIT


def _describe_encoding(name: str) -> dict:
    """Return an encoding's `name`, `alphabet` and character class proportions (`shares`)."""
    alphabet = ALPHABETS[name]
    class_probs = [
        len(re.findall(char_class, alphabet)) / len(alphabet)
        for char_class in _CHAR_CLASSES
    ]
    return {"name": name, "alphabet": alphabet, "shares": class_probs}


def _detect_encoding(token: Column) -> Column:
    """Return a struct describing the token's encoding, or null if no encoding matches."""
    cases = []
    for name, alphabet in ALPHABETS.items():
        # Single-case alphabets require a digit, so plain words are not read as encoded numbers.
        digit_lookahead = (
            "(?=.*[0-9])" if alphabet.islower() or alphabet.isupper() else ""
        )
        is_match = token.rlike(f"^{digit_lookahead}[{re.escape(alphabet)}]+$")
        cases.append(
            when(is_match, json_literal(_describe_encoding(name), _ENCODING_TYPE))
        )
    return coalesce(*cases)


def _array_sum(values: Column) -> Column:
    return aggregate(
        values, lit(0.0), lambda total, value: total + nvl(value, lit(0.0))
    )


def _symbol_score(token: Column, n: Column, alphabet: Column) -> Column:
    """Return the chi-squared statistic for uniform symbol frequency as a Wilson-Hilferty z-score."""
    alphabet_size = length(alphabet)
    squared_counts = transform(
        split(alphabet, ""), lambda symbol: F.pow(n - length(replace(token, symbol)), 2)
    )
    chi_squared = alphabet_size * _array_sum(squared_counts) / n - n
    variance = 2 / (9 * (alphabet_size - 1))
    return (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)


def _class_chi_squared(token: Column, n: Column, class_probs: Column) -> Column:
    """Return the chi-squared statistic for digit, uppercase, lowercase and punctuation counts."""
    other_counts = (
        length(regexp_replace(token, f"{char_class}+", ""))
        for char_class in _CHAR_CLASSES
    )
    counts = array(*(n - other_count for other_count in other_counts))
    return _array_sum(
        zip_with(
            counts,
            class_probs,
            lambda observed, p: try_divide(F.pow(observed - n * p, 2), n * p),
        )
    )


def _runs_score(token: Column, n: Column, class_probs: Column) -> Column:
    """Return the z-score of a runs test on the token's character classes."""
    transitions = (
        regexp_count(
            token, lit("|".join(f"{char_class}+" for char_class in _CHAR_CLASSES))
        )
        - 1
    )
    p_same_pair = _array_sum(transform(class_probs, lambda p: p * p))
    p_same_triple = _array_sum(transform(class_probs, lambda p: p * p * p))
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    return (transitions - (n - 1) * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation_score(values: Column, n: Column) -> Column:
    """Return the lag-1 autocorrelation of standardized values as a z-score."""
    products = zip_with(
        values, F.slice(values, 2, n), lambda value, next_value: value * next_value
    )
    return _array_sum(products) / sqrt(n - 1)


def _standardized_values(token: Column, alphabet: Column) -> Column:
    """Return the symbol values, scaled so that uniform draws have mean 0 and variance 1."""
    alphabet_size = octet_length(alphabet)
    mean = (alphabet_size + 1) / 2
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
    return transform(
        split(token, ""), lambda symbol: (position(symbol, alphabet) - mean) / stddev
    )


def _score_tokens(tokens: DataFrame) -> DataFrame:
    """Compute the four test statistics for tokens that have a `length` and an `encoding` struct."""
    token, n = col("token"), col("length")
    alphabet = col("encoding.alphabet")
    class_probs = col("encoding.shares")
    return (
        tokens.withColumn("values", _standardized_values(token, alphabet))
        .withColumns(
            {
                "symbol_score": _symbol_score(token, n, alphabet),
                "class_chi_squared": _class_chi_squared(token, n, class_probs),
                "runs_score": _runs_score(token, n, class_probs),
                "serial_score": _serial_correlation_score(col("values"), n),
                "encoding": col("encoding.name"),
            }
        )
        .drop("token", "values")
    )


def with_test_scores(tokens: DataFrame) -> DataFrame:
    """Replace `token` with its `encoding`, its `length` and the four test statistics.

    Tokens that match no encoding or have fewer than three symbols are dropped.
    """
    token = col("token")
    with_encoding = tokens.withColumns(
        {"encoding": _detect_encoding(token), "length": length(token)}
    )
    return _score_tokens(with_encoding.filter("encoding IS NOT NULL AND length > 2"))


def _combined_test_score() -> Column:
    """Combine the test statistics into a score that is approximately normal for natural tokens.

    Natural tokens tend to repeat symbols and stay in one character class, so the symbol and runs
    tests are one-sided. Class proportions are the strongest signal for short tokens and get
    double weight.
    """
    return expr("""log1p(pow(greatest(symbol_score, 0), 2) + 2 * class_chi_squared
            + pow(least(runs_score, 0), 2) + pow(serial_score, 2))""")


def _decoy_length() -> Column:
    """Round `length` down to one of four buckets per power of two, capped at `MAX_DECOY_LENGTH`."""
    step = expr("shiftleft(1, greatest(length(bin(length)) - 3, 0))")
    return least(col("length") - col("length") % step, lit(MAX_DECOY_LENGTH))


def compute_decoy_baselines(buckets: DataFrame) -> DataFrame:
    """Return the `mean` and standard `deviation` of decoy scores per `encoding` and `decoy_length`."""
    encodings = json_literal(
        {n: _describe_encoding(n) for n in ALPHABETS}, f"map<string,{_ENCODING_TYPE}>"
    )
    styles = {
        name: natural_token_style(alphabet) for name, alphabet in ALPHABETS.items()
    }
    decoys = (
        buckets.select("encoding", "decoy_length")
        .distinct()
        .withColumn("number", explode(sequence(lit(1), lit(N_DECOYS))))
        .repartition(len(ALPHABETS), "number")
        .withColumn(
            "style", json_literal(styles, f"map<string,{STYLE_TYPE}>")[col("encoding")]
        )
        .select(
            encodings[col("encoding")].alias("encoding"),
            col("decoy_length").alias("length"),
            generate_decoy(col("style"), col("decoy_length"), col("number")).alias(
                "token"
            ),
        )
    )
    # Round so that floating-point summation order does not change the results between runs.
    mean, stddev = (
        F.round(agg_func(_combined_test_score()), 6) for agg_func in (avg, F.stddev)
    )
    by_bucket = _score_tokens(decoys).groupBy(
        "encoding", col("length").alias("decoy_length")
    )
    return by_bucket.agg(mean.alias("mean"), stddev.alias("deviation"))


def _p_value(z_score: Column) -> Column:
    """Return the standard normal CDF at `z_score`, rounded up to the grid."""
    limit = lit(_LAST_STEP)
    step = greatest(least(ceil(z_score * _STEPS_PER_UNIT), limit), -limit)
    grid = (
        NormalDist().cdf(step / _STEPS_PER_UNIT)
        for step in range(-_LAST_STEP, _LAST_STEP + 1)
    )
    return get(literal_array(grid), (step + _LAST_STEP).cast("int"))


def _p_value_cutoffs(p_values: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the largest significant p-value for each `encoding` and `band` that has one."""
    stratum = Window.partitionBy("encoding", "band")
    # Storey's estimator: half of natural tokens, and almost no keys, have a p-value above 0.5.
    n_above_half = F.sum(expr("if(p_value > 0.5, count, 0)")).over(stratum)
    n_true_nulls = least(2 * (n_above_half + 1), F.sum("count").over(stratum))
    rank = F.sum("count").over(stratum.orderBy("p_value"))
    return (
        p_values.groupBy("encoding", "band", "p_value")
        .count()
        .withColumn("allowed", false_discovery_rate * rank / n_true_nulls)
        .filter("p_value <= least(allowed, 0.5)")
        .groupBy("encoding", "band")
        .agg(F.max("p_value").alias("cutoff"))
    )


def find_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the rows whose `token` is classified as random, with `encoding` and `p_value`.

    The false discovery rate is controlled with the Benjamini-Hochberg procedure, using Storey's
    estimate of the number of true nulls. Tokens are stratified by encoding and power-of-two length
    band, so a large number of short words cannot mask a long key.
    """
    scored = with_test_scores(tokens).select(
        *(name for name in tokens.columns if name != "token"),
        "encoding",
        length(F.bin("length")).alias("band"),
        _decoy_length().alias("decoy_length"),
        _combined_test_score().alias("departure"),
    )
    scored = stage(scored, "tested-tokens")

    # Both broadcast tables are small: at most 31 rows per encoding, one per length or band.
    baselines = stage(compute_decoy_baselines(scored), "ordinary-departures")
    p_values = (
        scored.join(broadcast(baselines), ["encoding", "decoy_length"])
        .withColumn("p_value", _p_value(expr("(departure - mean) / deviation")))
        .drop("decoy_length", "departure", "mean", "deviation")
    )
    with_cutoffs = p_values.join(
        broadcast(_p_value_cutoffs(p_values, false_discovery_rate)),
        ["encoding", "band"],
    )
    return with_cutoffs.filter("p_value <= cutoff").drop("band", "cutoff")
