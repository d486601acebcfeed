"""Synthetic tokens that provide a baseline for names, paths and numbers in randomness tests."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    concat,
    greatest,
    initcap,
    left,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

# English letter frequencies for a to z, as rounded percentages with a minimum of 1.
_LETTER_FREQUENCIES = (
    8,
    2,
    3,
    4,
    13,
    2,
    2,
    6,
    7,
    1,
    1,
    4,
    2,
    7,
    8,
    2,
    1,
    6,
    6,
    9,
    3,
    1,
    2,
    1,
    2,
    1,
)
_WEIGHTED_ENGLISH_LETTERS = "".join(
    letter * n for letter, n in zip(string.ascii_lowercase, _LETTER_FREQUENCIES)
)
_SHORTEST_WORD, _LONGEST_WORD = 2, 8

STYLE_TYPE = "struct<symbols:string,capitalised:boolean,joints:string>"


def natural_token_style(alphabet: str) -> dict:
    """Return an alphabet's token style: word characters (`symbols`) and separators (`joints`).

    Mixed-case alphabets give camel-case names separated by any non-alphanumeric characters.
    Single-case alphabets give words separated by digits. Alphabets with fewer than 26 letters give
    numbers separated by those letters.
    """
    letters = "".join(filter(str.isalpha, alphabet))
    digits = "".join(filter(str.isdigit, alphabet))
    if len(letters) < len(string.ascii_lowercase):
        return {"symbols": digits, "capitalised": False, "joints": letters}
    if letters.islower() or letters.isupper():
        symbols = (
            _WEIGHTED_ENGLISH_LETTERS
            if letters.islower()
            else _WEIGHTED_ENGLISH_LETTERS.upper()
        )
        return {"symbols": symbols, "capitalised": False, "joints": digits}
    separators = "".join(symbol for symbol in alphabet if not symbol.isalnum())
    return {
        "symbols": _WEIGHTED_ENGLISH_LETTERS,
        "capitalised": True,
        "joints": separators,
    }


def generate_decoy(style: Column, length: Column, seed: Column) -> Column:
    """Generate a deterministic token in `style`, with a separator after about half of its words."""

    def random_int(bound: Column | int, *salts: Column | str) -> Column:
        return pmod(xxhash64(seed, *map(lit, salts)), lit(bound)).cast("int")

    def generate_word(word_index: Column) -> Column:
        def sample_symbol(pos: Column) -> Column:
            return substring(
                style.symbols,
                1 + random_int(F.length(style.symbols), word_index, pos),
                1,
            )

        size = _SHORTEST_WORD + random_int(
            _LONGEST_WORD - _SHORTEST_WORD + 1, word_index, "size"
        )
        word = array_join(transform(sequence(lit(1), size), sample_symbol), "")
        separator_pos = 1 + random_int(
            greatest(2 * F.length(style.joints), lit(1)), word_index, "joint"
        )
        cased_word = when(style.capitalised, initcap(word)).otherwise(word)
        return concat(cased_word, substring(style.joints, separator_pos, 1))

    word_indices = sequence(lit(1), ceil(length / _SHORTEST_WORD))
    return left(array_join(transform(word_indices, generate_word), ""), length)
