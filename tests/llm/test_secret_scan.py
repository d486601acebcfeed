"""Tests for secret scanning. All keys and passwords are fake test data."""

import base64
import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import NormalDist, fmean, pstdev

import pytest

from flatwise.llm.randomness import (
    ALPHABETS,
    find_random_tokens,
    compute_decoy_baselines,
    with_test_scores,
)
from flatwise.llm.secret_scan import find_secrets
from tests.llm.corpora import random_prose, table

RNG = random.Random(5)
HEX_TOKEN = RNG.randbytes(20).hex()
AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
KEYS = {
    "base64": "+" + base64.b64encode(RNG.randbytes(32)).decode(),
    "base32": base64.b32encode(RNG.randbytes(25)).decode(),
    "base62": "".join(RNG.choices(string.ascii_letters + string.digits, k=36)),
    "upper hex": RNG.randbytes(24).hex().upper(),
}
NON_SECRETS = (
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/share/applications/editor",
    "a_rather_long_variable_name_2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "31415926535897932384626433832795",
    "123e4567-e89b-12d3-a456-426614174000",
    "A1" * 20,
)
TEXTS = [
    f'😀é token = "{HEX_TOKEN}" and API_KEY:{AWS_ACCESS_KEY}',
    "password=short passwd: 'long.enough=' Secret\"  =x1234567",
    "token=secret = swallowed_by_the_short_match",
    "to\N{KELVIN SIGN}en=not_an_ascii_letter",
    f"{HEX_TOKEN[:31]} {HEX_TOKEN[:32]} {AWS_ACCESS_KEY[:15]} AKIA{AWS_ACCESS_KEY}",
    f"{random_prose(100_000, 1)} " + f"{HEX_TOKEN} " * 2000 + "apikey=at_the_very_end",
    "😀 " + " ".join(KEYS.values()),
    " ".join(NON_SECRETS),
    "",
    None,
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]


def reference_secret_spans(text):
    keyword = "(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", rf"""(?ai){keyword}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    return [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


@pytest.fixture(scope="module")
def found(spark):
    return find_secrets(table(spark, ROWS)).collect()


def test_known_formats_match_reference_regexes(found):
    expected = [
        (doc_id, *span)
        for doc_id, text in set(ROWS)
        for span in reference_secret_spans(text)
    ]
    assert Counter(row[:4] for row in found if row.kind != "random") == Counter(
        expected
    )


def test_detects_unknown_format_keys_and_their_encodings(found):
    keys = {
        row.encoding: TEXTS[6][row.start : row.end] for row in found if row.doc_id == 6
    }
    assert keys == KEYS


def test_non_secrets_are_not_flagged_as_random(found):
    assert not [row for row in found if row.doc_id == 7 and row.kind == "random"]


def test_detects_keys_inside_mixed_alphabet_tokens(spark):
    # Fake keys: one in a URL path, and a padded one after a prefix.
    path_key = KEYS["base62"]
    padded_key = f"{KEYS['base64'][1:15]}/{KEYS['base64'][16:]}"
    text = f"😀 https://example.com/my-team/hooks/{path_key} and live_{padded_key} end"
    rows = [
        (1, text),
        (1, text),
        (2, "/usr/share/my-editor/AbstractSingletonProxyFactoryBean"),
    ]
    spans = Counter(row[:4] for row in find_secrets(table(spark, rows)).collect())
    for key in (path_key, padded_key):
        assert spans[1, "random", text.index(key), text.index(key) + len(key)] == 1
    assert {doc_id for doc_id, *_ in spans} == {1}


def test_random_token_scores_are_standard_normal(spark):
    tokens = [
        ("".join(RNG.choices(symbols, k=64)),)
        for symbols in [*ALPHABETS.values()] * 150
    ]
    scores = with_test_scores(spark.createDataFrame(tokens, "token string")).collect()
    for name in ("symbol_score", "runs_score", "serial_score"):
        values = [row[name] for row in scores]
        assert (fmean(values), pstdev(values)) == pytest.approx((0, 1), abs=0.12)


def test_controls_false_discovery_rate_among_many_identifiers(spark):
    identifiers = [random_prose(7, n).title().replace(" ", "") for n in range(3000)]
    keys = ["".join(RNG.choices(ALPHABETS["base62"], k=40)) for _ in range(100)]
    rows = [(token, token in keys) for token in identifiers + keys]
    tokens_df = spark.createDataFrame(rows, "token string, key boolean")
    discovered = Counter(
        row.key for row in find_random_tokens(tokens_df, 0.05).collect()
    )
    assert discovered[True] >= 95
    assert discovered[False] <= 0.05 * discovered.total()


TOKEN_LENGTHS = (20, 24, 32, 40)


def generate_labeled_tokens(n_identifiers, n_keys, encodings=("base62",)):
    """Return {token: is_key} for CamelCase identifiers and random keys of all `TOKEN_LENGTHS`."""
    rng, tokens = random.Random(8), {}
    for length in TOKEN_LENGTHS:
        for n in range(n_identifiers):
            tokens[
                random_prose(length, (length, n)).title().replace(" ", "")[:length]
            ] = False
        for encoding in encodings * n_keys:
            tokens["".join(rng.choices(ALPHABETS[encoding], k=length))] = True
    return tokens


def test_detects_short_keys_among_thirty_times_as_many_identifiers(spark):
    tokens_df = spark.createDataFrame(
        generate_labeled_tokens(6000, 200).items(), "token string, key boolean"
    )
    detected = find_random_tokens(
        tokens_df.selectExpr("*", "length(token) AS n"), 0.05
    ).collect()
    true_positives = Counter(row.n for row in detected if row.key)
    assert all(
        true_positives[n] >= min_recall * 200
        for n, min_recall in zip(TOKEN_LENGTHS, (0.85, 0.9, 0.97, 0.99))
    )
    assert true_positives.total() >= 0.95 * len(detected)


def reference_randomness_deviation(token, alphabet):
    def classify_char(symbol):
        return symbol.isdigit(), symbol.isupper(), symbol.islower()

    n, size = len(token), len(alphabet)
    chi_squared = sum(
        (token.count(symbol) - n / size) ** 2 / (n / size) for symbol in alphabet
    )
    cbrt_variance = 2 / (9 * (size - 1))
    symbol_score = (
        math.cbrt(chi_squared / (size - 1)) - 1 + cbrt_variance
    ) / math.sqrt(cbrt_variance)

    classes = [*map(classify_char, token)]
    class_probs = {
        c: count / size for c, count in Counter(map(classify_char, alphabet)).items()
    }
    class_chi_squared = sum(
        (classes.count(c) - n * p) ** 2 / (n * p) for c, p in class_probs.items()
    )
    sum_p2, sum_p3 = (sum(p**power for p in class_probs.values()) for power in (2, 3))
    variance = (n - 1) * sum_p2 * (1 - sum_p2) + 2 * (n - 2) * (sum_p3 - sum_p2**2)
    runs_score = (
        sum(a != b for a, b in pairwise(classes)) - (n - 1) * (1 - sum_p2)
    ) / math.sqrt(variance)

    values = [
        (alphabet.index(symbol) - (size - 1) / 2) / pstdev(range(size))
        for symbol in token
    ]
    serial_score = sum(a * b for a, b in pairwise(values)) / math.sqrt(n - 1)
    return math.log1p(
        max(symbol_score, 0) ** 2
        + 2 * class_chi_squared
        + min(runs_score, 0) ** 2
        + serial_score**2
    )


def test_random_token_detection_matches_reference(spark):
    tokens = [
        token
        for token in generate_labeled_tokens(150, 8, (*ALPHABETS,))
        if not token.isupper()
    ]
    decoy_specs = [(name, length) for name in ALPHABETS for length in TOKEN_LENGTHS]
    baselines = compute_decoy_baselines(
        spark.createDataFrame(decoy_specs, "encoding string, decoy_length int")
    )
    baselines = {
        row[:2]: NormalDist(row.mean, row.deviation) for row in baselines.collect()
    }

    strata, expected = defaultdict(list), {}
    for token in tokens:
        name = next(
            name for name, symbols in ALPHABETS.items() if set(token) <= set(symbols)
        )
        score = baselines[name, len(token)].zscore(
            reference_randomness_deviation(token, ALPHABETS[name])
        )
        p_value = NormalDist().cdf(max(math.ceil(20 * score) / 20, -10))
        strata[name, len(token).bit_length()].append((p_value, token))
    for stratum in strata.values():
        n_true_nulls = min(2 * (1 + sum(p > 0.5 for p, _ in stratum)), len(stratum))
        ranked = enumerate(sorted(stratum), start=1)
        significant = [
            p for rank, (p, _) in ranked if p <= min(0.05 * rank / n_true_nulls, 0.5)
        ]
        expected |= {
            token: p for p, token in stratum if p <= max(significant, default=-1)
        }

    tokens_df = spark.createDataFrame(zip(tokens, tokens), "token string, text string")
    actual = find_random_tokens(tokens_df, 0.05).select("text", "p_value").collect()
    assert dict(actual) == pytest.approx(expected)


def test_empty_input_has_no_secrets(spark):
    assert find_secrets(table(spark, [])).isEmpty()
