"""Credential detection in text using known patterns and randomness tests."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from flatwise.llm.documents import document_key, text_or_empty
from flatwise.llm.randomness import ALPHABETS, find_random_tokens
from flatwise.runtime.storage import stage


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    `group` is the capture group containing the secret, and must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Values assigned to credential-like names, AWS access key ids, and long hexadecimal strings.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Candidates for the randomness tests. Shorter tokens do not provide enough statistical evidence.
LONG_TOKEN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}={0,2}")

# If a long token mixes alphabets, its maximal runs in each alphabet are tested instead.
_ALPHABET_RUN_PATTERNS = tuple(
    SecretPattern(name, f"[{re.escape(alphabet)}]{{20,}}={{0,2}}")
    for name, alphabet in ALPHABETS.items()
)


def _matches(text: Column, secret_pattern: SecretPattern) -> Column:
    """Extract a pattern's matches, each with its end offset relative to the previous match's end."""
    regex = lit(secret_pattern.pattern)
    matches = arrays_zip(
        split(text, regex).alias("gap"),
        regexp_extract_all(text, regex, 0).alias("match"),
        regexp_extract_all(text, regex, secret_pattern.group).alias("secret"),
    )

    def build_match_struct(entry: Column, index: Column) -> Column:
        return struct(
            lit(secret_pattern.kind).alias("kind"),
            index.alias("number"),
            (length(entry.gap) + length(entry.match)).alias("advance"),
            when(length(entry.secret) >= secret_pattern.min_chars, entry.secret).alias(
                "secret"
            ),
        )

    return when(
        text.rlike(secret_pattern.pattern), transform(matches, build_match_struct)
    ).otherwise(array())


def _locate_matches(texts: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Find each pattern's leftmost non-overlapping matches, with the secret's `start` and `end`."""
    matches = inline(concat(*(_matches(col("text"), pattern) for pattern in patterns)))
    end = F.sum("advance").over(
        Window.partitionBy("document", "kind").orderBy("number")
    )
    return (
        texts.select("document", matches)
        .filter("advance IS NOT NULL")
        .distinct()
        .withColumn("end", end)
        .filter("secret IS NOT NULL")
        .selectExpr(
            "document", "kind", "`end` - length(secret) AS start", "`end`", "secret"
        )
    )


def _split_by_alphabet(tokens: DataFrame) -> DataFrame:
    """Replace each mixed-alphabet token with its distinct `_ALPHABET_RUN_PATTERNS` matches."""
    is_single_alphabet = col("secret").rlike(
        f"^(?:{'|'.join(run.pattern for run in _ALPHABET_RUN_PATTERNS)})$"
    )
    mixed_tokens = tokens.filter(~is_single_alphabet).selectExpr(
        "struct(document, kind, start) AS document", "secret AS text"
    )
    runs = _locate_matches(mixed_tokens, _ALPHABET_RUN_PATTERNS).selectExpr(
        "document.document",
        "document.kind",
        "document.start + start AS start",
        "document.start + `end` AS `end`",
        "secret",
    )
    return tokens.filter(is_single_alphabet).unionByName(runs.distinct())


def find_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    false_discovery_rate: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per secret: `doc_id`, `kind`, and `start` and exclusive `end` in code points.

    Matches of `patterns` are always reported. Long tokens flagged by the `randomness` tests are
    added with the kind 'random', their `encoding` and their `p_value`. A token that matches no
    single encoding, such as a URL path, is split into long single-encoding runs for testing. These
    runs may overlap, as may spans of different kinds. Each text is scanned once, in full, and only
    the matches are shuffled.

    Null texts, empty texts and empty input produce no rows. Rows with the same id and text are
    deduplicated, and null ids are preserved. `document` is the row's `document_key`, which
    distinguishes texts that share an id. Other columns are ignored.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("The false discovery rate must lie between 0 and 1")
    texts = docs.select(
        document_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    matches = stage(_locate_matches(texts, [*patterns, LONG_TOKEN]), "matches")

    is_candidate = col("kind") == LONG_TOKEN.kind
    span_columns = [
        col("document.id").alias("doc_id"),
        "kind",
        "start",
        "end",
        "document",
    ]
    candidates = _split_by_alphabet(matches.filter(is_candidate))
    tokens = candidates.select(*span_columns, expr("rtrim('=', secret)").alias("token"))
    random_tokens = find_random_tokens(tokens, false_discovery_rate)
    return (
        matches.filter(~is_candidate)
        .select(*span_columns)
        .unionByName(random_tokens, allowMissingColumns=True)
    )
