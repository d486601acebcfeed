"""Three rules for extracting the district from an address. Each falls back to 'Khác' (other)."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    call_function,
    coalesce,
    concat,
    exists,
    get,
    lit,
    lower,
    regexp_extract,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

from flatwise.functions.columns import column, let, literal_array
from flatwise.functions.text import (
    OPTIONAL_SPACE,
    build_trie_regex,
    lookup,
    find_phrases,
    strip,
)
from flatwise.vocabulary import (
    CITY_NAME,
    DISTRICT_ALIASES,
    DISTRICT_NUMBERS,
    DISTRICT_PREFIXES,
    DISTRICT_TITLES,
    OTHER,
    UNPREFIXED_DISTRICT_ALIASES,
)

Aliases = Mapping[str, str]

# Addresses end in ward, district and city, so the district is among the last three parts.
_TAIL_PARTS = (-1, -2, -3)

_LOOSE_NUMBER = rf"q(?:uận|\.)?{OPTIONAL_SPACE}([0-9]{{1,2}})"
_STRICT_NUMBER = rf"q(?:uận|uan|\.)?{OPTIONAL_SPACE}([0-9]{{1,2}})(?![\p{{L}}\p{{N}}_])"


def _with_matched_aliases(
    address: str | Column, aliases: Aliases, resolve: Callable[[Column, Column], Column]
) -> Column:
    """Call `resolve` with the lower-cased address and the aliases it contains."""
    return let(
        lower(column(address)),
        lambda text: let(
            find_phrases(text, list(aliases)), lambda matches: resolve(text, matches)
        ),
    )


def _first_matching_alias(text: Column, mentioned: Column) -> Column:
    return get(F.filter(mentioned, lambda alias: text.contains(alias)), 0)


def _numbered_district(text: Column, pattern: str) -> Column:
    """Return 'Quận N' for the first match of `pattern` if N is a valid district number."""
    names = {
        digits: f"Quận {n}" for n in DISTRICT_NUMBERS for digits in (f"{n}", f"{n:02}")
    }
    return lookup(regexp_extract(text, pattern, 1), names)


def _search_tail(text: Column, search: Callable[[Column], Column]) -> Column:
    """Search the last comma-separated parts right to left and return the first non-null result."""
    parts = transform(
        literal_array(_TAIL_PARTS),
        lambda index: substring_index(
            call_function("substring_index", text, lit(","), index), ",", 1
        ),
    )
    initial = lit(None).cast("string")
    first_match = aggregate(
        parts, initial, lambda acc, part: coalesce(acc, search(part))
    )
    return when(text.contains(","), first_match)


def district_by_dictionary(
    address: str | Column, aliases: Aliases = DISTRICT_ALIASES
) -> Column:
    """Match a district alias near the end of the address, falling back to anywhere in it."""

    def resolve(text: Column, mentioned: Column) -> Column:
        tail_match = _search_tail(
            text, lambda part: _first_matching_alias(part, mentioned)
        )
        is_ambiguous = array_size(mentioned) > 1
        return lookup(
            coalesce(when(is_ambiguous, tail_match), get(mentioned, 0)), aliases
        )

    return coalesce(_with_matched_aliases(address, aliases, resolve), lit(OTHER))


def district_by_number(
    address: str | Column, aliases: Aliases = DISTRICT_ALIASES
) -> Column:
    """Match an alias anywhere, then a district number, then the last part with a district title."""

    def resolve(text: Column, mentioned: Column) -> Column:
        alias_district = lookup(get(mentioned, 0), aliases)
        return coalesce(alias_district, _numbered_district(text, _LOOSE_NUMBER))

    titled_parts = F.filter(
        split(column(address), ","),
        lambda part: part.rlike(build_trie_regex(DISTRICT_TITLES))
        & ~part.contains(CITY_NAME),
    )
    title_match = strip(try_element_at(titled_parts, lit(-1)))
    return coalesce(
        _with_matched_aliases(address, aliases, resolve), title_match, lit(OTHER)
    )


def waterfall(
    text: Column, mentioned: Column, district_of: Callable[[Column], Column]
) -> Column:
    """Apply the `district_by_waterfall` rule to a lower-cased address and its matched aliases."""
    prefixes = literal_array(f"{prefix} " for prefix in DISTRICT_PREFIXES)

    def match_alias_or_number(part: Column) -> Column:
        alias_district = district_of(_first_matching_alias(part, mentioned))
        return coalesce(alias_district, _numbered_district(part, _STRICT_NUMBER))

    def has_district_prefix(alias: Column) -> Column:
        return exists(prefixes, lambda prefix: text.contains(concat(prefix, alias)))

    unambiguous_aliases = concat(
        F.filter(mentioned, has_district_prefix),
        array_intersect(literal_array(UNPREFIXED_DISTRICT_ALIASES), mentioned),
    )
    return coalesce(
        _search_tail(text, match_alias_or_number),
        _numbered_district(text, _STRICT_NUMBER),
        district_of(get(unambiguous_aliases, 0)),
        lit(OTHER),
    )


def district_by_waterfall(
    address: str | Column, aliases: Aliases = DISTRICT_ALIASES
) -> Column:
    """Match aliases and numbers from the end of the address to avoid false matches on street names.

    Elsewhere in the address, an alias matches only if it follows a prefix such as 'quận' or is one
    of the few that always refer to a district.
    """
    resolve = partial(waterfall, district_of=partial(lookup, labels=aliases))
    return _with_matched_aliases(address, aliases, resolve)


DISTRICT_RULES = {
    "dictionary": district_by_dictionary,
    "numbered": district_by_number,
    "waterfall": district_by_waterfall,
}


def find_district(
    address: str | Column, rule: str = "dictionary", aliases: Aliases = DISTRICT_ALIASES
) -> Column:
    """Extract the district using the named rule from `DISTRICT_RULES`."""
    if rule not in DISTRICT_RULES:
        raise ValueError(
            f"Unknown district rule {rule!r}; choose from {list(DISTRICT_RULES)}"
        )
    return DISTRICT_RULES[rule](address, aliases)
