"""Parse a single delivered file into records within one task.

Spark's readers apply one header to all files and continue past malformed input, but each delivered
file must be validated separately. The standard library's parsers do that several times faster than
the equivalent Spark expressions, which `csv_records` provides for files too large for one task.
"""

import csv
import io
import json
import re
from collections.abc import Iterable, Sequence
from functools import cache

from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.vocabulary import MISSING_TOKENS

register_pickle_by_value(__name__)

Record = list[str | None]

# Lone surrogates cannot occur in decoded UTF-8, so they are safe to use as sentinels.
_BARE_CR_SENTINEL = chr(0xD800)
_EOF_SENTINEL = chr(0xD801)

_MISSING = frozenset(MISSING_TOKENS)


def header_name(header: str) -> str:
    """Normalize a raw header to a column name, e.g. ' Gia/m2 ' to 'gia_m2'."""
    return header.strip().lower().replace("/", "_")


def _parse_csv_rows(body: str) -> list[list[str]]:
    """Parse the non-empty rows. Only LF and CRLF end a row; a bare CR is treated as data."""
    text, n_bare_crs = re.subn(
        r"\r(?!\n)", _BARE_CR_SENTINEL, body.removeprefix("\N{BYTE ORDER MARK}")
    )
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 2))
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(f"{text}\n{_EOF_SENTINEL}", newline="\n"))
    )
    if last_row != [_EOF_SENTINEL]:
        raise ValueError("A quote is never closed")
    if n_bare_crs:
        return [
            [field.replace(_BARE_CR_SENTINEL, "\r") for field in row] for row in rows
        ]
    return rows


def csv_records(body: str, columns: Sequence[str]) -> list[Record]:
    """Parse CSV and select `columns` by header. Absent fields and missing-value tokens become None.

    Raises ValueError for an unclosed quote or a record with more fields than the header.
    """
    header, *rows = _parse_csv_rows(body) or [[]]
    if any(len(row) > len(header) for row in rows):
        raise ValueError("A record is longer than the header")
    names = [header_name(name) for name in header]
    positions = [names.index(name) if name in names else len(names) for name in columns]
    padded_rows = (row + [""] * (len(names) + 1 - len(row)) for row in rows)
    return [
        [None if row[i] in _MISSING else row[i] for i in positions]
        for row in padded_rows
    ]


class _RawNumber(str):
    """A JSON number preserved as its original source text."""


def _to_json_text(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(k)}:{_to_json_text(v)}" for k, v in value.items()
            )
            + "}"
        )
    return (
        str(value)
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _deduplicate_keys_keep_last(pairs: list[tuple]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        for key, _ in pairs:
            members[key] = members.pop(key)
    return members


def _all_objects(values: Iterable) -> bool:
    return all(isinstance(value, dict) for value in values)


def _parse_json(text: str):
    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_constant,
        object_pairs_hook=_deduplicate_keys_keep_last,
    )


def _extract_records(document) -> list[dict]:
    """Extract records from an array of objects or a `{column: {row index: value}}` object.

    If keys normalize to the same name, the last is kept. Raises ValueError for any other layout.
    """
    normalize_name = cache(header_name)
    if isinstance(document, list) and _all_objects(document):
        return [
            dict(zip(map(normalize_name, record), record.values()))
            for record in document
        ]
    if not (isinstance(document, dict) and _all_objects(document.values())):
        raise ValueError("The document is laid out neither by record nor by column")

    indexes = set().union(*document.values())
    if not all(index.isascii() and index.isdigit() for index in indexes):
        raise ValueError("A row index is not a whole number")
    records = {row_number: {} for row_number in sorted(map(int, indexes))}
    for name, cells in dict(
        zip(map(normalize_name, document), document.values())
    ).items():
        for index, value in cells.items():
            records[int(index)][name] = value
    return list(records.values())


def _format_json_cell(value) -> str | None:
    """Pass strings and nulls through, and serialize any other value as JSON.

    An escaped lone surrogate cannot be encoded as UTF-8 and is replaced with a question mark.
    """
    if value is None:
        return None
    return (
        (value if type(value) is str else _to_json_text(value))
        .encode(errors="replace")
        .decode()
    )


def json_records(body: str, columns: Sequence[str]) -> list[Record]:
    """Parse a JSON document and select `columns` from each record."""
    records = _extract_records(_parse_json(body))
    return [
        [_format_json_cell(record.get(name)) for name in columns] for record in records
    ]


READERS = {"csv": csv_records, "json": json_records}


def read_document(
    file_format: str | None, body: str | None, columns: Sequence[str]
) -> tuple[str, list[Record]]:
    """Return a file's status and records. There are no records unless the status is 'loaded'."""
    if file_format not in READERS:
        return "unsupported", []
    try:
        records = READERS[file_format](body, columns) if body else []
    except (ValueError, RecursionError, csv.Error):
        return "unreadable", []
    return ("loaded" if records else "empty"), records
