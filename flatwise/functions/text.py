"""Trimming, lookups and keyword search in free text. Unicode is never normalised."""

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    coalesce,
    element_at,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    try_element_at,
    when,
)

from flatwise.functions.columns import column, json_literal, literal_array, literal_map

Label = str | int | float

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
OPTIONAL_SPACE = r"\p{IsWhite_Space}*+"

# Phrases are grouped by common prefix (stem). Up to this many groups, searching for each stem
# separately is faster than a single regex.
MOST_STEMS = 250
_STEM_LENGTH = 3


def strip(text: str | Column, characters: str = WHITE_SPACE) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(column(text), lit(characters))


def lookup(text: str | Column, labels: Mapping[str, Label]) -> Column:
    """Look up `text` in `labels` by exact match, returning null if it is missing."""
    return try_element_at(literal_map(labels), column(text))


def map_values(
    text: str | Column, labels: Mapping[str, Label], default: Label | None = None
) -> Column:
    """Trim `text` and look it up in `labels`, returning `default` for null or unmapped values."""
    label = lookup(strip(column(text).cast("string")), labels)
    return label if default is None else coalesce(label, lit(default))


def presence_flag(
    value: str | Column, present: Label = "True", absent: Label = "False"
) -> Column:
    """Return `present` for any non-null value and `absent` for null."""
    return when(column(value).isNull(), lit(absent)).otherwise(lit(present))


def label_by_first_keyword(text: Column, labels: Mapping[str, Label]) -> Column:
    """Return the label of the first keyword in a small mapping that occurs in `text`, else null."""
    if not labels:
        return lit(None)
    (keyword, label), *rest = labels.items()
    case_expr = when(text.contains(keyword), label)
    for keyword, label in rest:
        case_expr = case_expr.when(text.contains(keyword), label)
    return case_expr


def build_trie_regex(phrases: Iterable[str]) -> str:
    """Build a regex that matches the longest phrase starting at the current position.

    The regex is structured as a trie, so the cost per position barely grows with the phrase count.
    """
    sorted_phrases = sorted(set(phrases))
    stem = os.path.commonprefix(sorted_phrases)
    suffixes = [phrase[len(stem) :] for phrase in sorted_phrases]
    if len(suffixes) == 1:
        return re.escape(stem)
    # Reverse the order so that the empty suffix is tried last.
    branches = [
        build_trie_regex(group)
        for _, group in groupby(reversed(suffixes), lambda s: s[:1])
    ]
    return f"{re.escape(stem)}(?:{'|'.join(branches)})"


def _match_ranks_by_stem(
    text: Column, phrases: Sequence[str], groups: Iterable[list[int]]
) -> Column:
    """Return candidate phrase ranks from each group whose common prefix occurs in `text`."""
    stems = [
        {
            "stem": os.path.commonprefix([phrases[rank] for rank in ranks]),
            "ranks": ranks,
        }
        for ranks in groups
    ]
    matched_groups = F.filter(
        json_literal(stems, "array<struct<stem string, ranks array<int>>>"),
        lambda group: text.contains(group["stem"]),
    )
    return flatten(matched_groups["ranks"])


def _match_ranks_by_scan(text: Column, phrases: Sequence[str]) -> Column:
    """Return the ranks of the longest match at each position and of all phrases that prefix it."""
    ranks = {phrase: rank for rank, phrase in enumerate(phrases)}
    prefix_lists = (
        [phrase[:end] for end in range(len(phrase) + 1)] for phrase in phrases
    )
    prefix_ranks = [
        [ranks[p] for p in prefixes if p in ranks] for prefixes in prefix_lists
    ]
    matched_ranks = transform(
        regexp_extract_all(text, lit(f"(?=({build_trie_regex(phrases)}))")),
        lambda match: element_at(
            json_literal(prefix_ranks, "array<array<int>>"),
            array_position(literal_array(phrases), match).cast("int"),
        ),
    )
    return array_distinct(flatten(matched_ranks))


def find_phrases(text: Column, phrases: Sequence[str]) -> Column:
    """Return the phrases that occur in `text`, including overlaps, in the order of `phrases`."""
    groups = defaultdict(list)
    for rank, phrase in enumerate(phrases):
        groups[phrase[:_STEM_LENGTH]].append(rank)
    if len(groups) <= MOST_STEMS:
        ranks = _match_ranks_by_stem(text, phrases, groups.values())
    else:
        ranks = _match_ranks_by_scan(text, phrases)
    candidates = transform(
        sort_array(ranks), lambda rank: get(literal_array(phrases), rank)
    )
    return F.filter(candidates, lambda phrase: text.contains(phrase))
