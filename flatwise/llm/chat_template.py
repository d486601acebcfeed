"""A chat template for losslessly serialising conversation turns into a single string."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    encode,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    zip_with,
)

from flatwise.functions.columns import let

_ESCAPE = "&#"

# In this encoding every code point takes the same number of bytes.
_FIXED_WIDTH, _POINT_BYTES = "UTF-32", 4


def _escape_control_token(token: str) -> str:
    """Replace the first character of a control token with a numeric character reference."""
    return f"{_ESCAPE}{ord(token[0])};{token[1:]}"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `role_start`, its role, `role_end`, its text and `turn_end`.

    These markers and any `reserved` tokens are escaped inside roles and texts, so a message cannot
    end its turn early or impersonate another role. All other content is unchanged.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        tokens = self._controls
        inner_chars = "".join(token[1:] for token in tokens) + "0123456789;"
        if not all(token and token[0] not in inner_chars + "&" for token in tokens[1:]):
            raise ValueError(
                "A control string's first character cannot also be inside one"
            )
        if "&" in inner_chars:
            raise ValueError("A control string cannot hold '&', which escapes them")

    @property
    def _controls(self) -> tuple[str, ...]:
        return (_ESCAPE, self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in `text`."""
        for token in self._controls:
            text = replace(text, lit(token), lit(_escape_control_token(token)))
        return text

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        for token in reversed(self._controls):
            text = replace(text, lit(_escape_control_token(token)), lit(token))
        return text

    def heading(self, role: Column) -> Column:
        """Build the role header that precedes the text of a turn."""
        return concat(lit(self.role_start), self.escape(role), lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""
        start, middle, end = map(
            re.escape, (self.role_start, self.role_end, self.turn_end)
        )
        turn_pattern = lit(f"(?s){start}(.*?){middle}(.*?){end}")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def texts_under(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text from `start` to `end` of each span.

        Taking a substring scans from the start of the string, which takes quadratic time over all
        turns of a conversation. Spans are sliced from a fixed-width byte encoding instead.
        """
        # Prepend a space so that decoding does not treat a leading U+FEFF as a byte-order mark.
        space = encode(lit(" "), _FIXED_WIDTH)

        def extract_span(encoded: Column, span: Column) -> Column:
            start = span.start * _POINT_BYTES
            length = (span.end - span.start) * _POINT_BYTES
            padded = decode(
                concat(space, encoded.substr(start + 1, length)), _FIXED_WIDTH
            )
            return self.unescape(substr(padded, lit(2)))

        return let(
            encode(formatted, _FIXED_WIDTH),
            lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
        )
