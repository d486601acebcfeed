"""Tests for readers and writers. All input files, including the malformed ones, are synthetic."""

import csv
import io
import itertools
import json
import random

import pytest
from pyspark.errors import SparkRuntimeException

from flatwise.plans.cleaning import clean_listings
from flatwise.queries import files
from flatwise.runtime.session import session_settings
from flatwise.schema import RAW_COLUMNS
from flatwise.sources import sinks
from flatwise.sources.documents import read_document
from flatwise.sources.json_tables import read_json
from flatwise.vocabulary import MISSING_TOKENS
from tests.support import assert_rows_equal, run_duckdb, to_tuples

BOM = "\N{BYTE ORDER MARK}"
COLUMNS = ("gia", "gia_m2")

CSV_CASES = {
    "Gia,Gia/m2\n1,2\n": [["1", "2"]],
    f'{BOM}" GIA/M2 ",Extra,Gia,gia\r\n\r\n1,2,3,4\r\n\n5': [["3", "1"], [None, "5"]],
    'Gia,Gia/m2\n"a,\r\n\n""b""", c\\"d \n': [['a,\r\n\n"b"', ' c\\"d ']],
    'Gia,Gia/m2\n"N/A",null\n NA,""\n,': [[None, None], [" NA", None], [None, None]],
    'Gia\n"a"b\nc\rd\n \n""': [["ab", None], ["c\rd", None], [" ", None], [None, None]],
    f"Gia\n{'x' * 200_000}": [["x" * 200_000, None]],
    "Gia,Gia/m2\n": "empty",
    f"{BOM}\n\n": "empty",
    "": "empty",
    'Gia,Gia/m2\n1,2\n3,"4\n': "unreadable",
    "Gia,Gia/m2\n1,2\n3,4,\n": "unreadable",
}

JSON_CASES = {
    '[{"Gia": "N/A", " gia/M2": ""}, {}]': [["N/A", ""], [None, None]],
    '[{"Gia": 1.50, "Gia/m2": [true, {"ỷ": null}]}]': [["1.50", '[true,{"ỷ":null}]']],
    '[{"gia": "first", "GIA": "second", "gia": "last"}]': [["last", None]],
    '[{"Gia": "first", "gia": null}]': [[None, None]],
    '{"Gia": {"10": "c", "2": 12}, "Other": {"3": 1}}': [
        ["12", None],
        [None, None],
        ["c", None],
    ],
    '{"Gia": {"0": "a"}, "gia": {"1": "b"}}': [[None, None], ["b", None]],
    json.dumps([{"Gia": f"cut {chr(0xD83C)}"}]): [["cut ?", None]],
    "[]": "empty",
    '{"Gia": {}}': "empty",
    **dict.fromkeys(
        [
            '[{"Gia": "1"}, {"Gia": "2',
            '[{"Gia": "1"}] extra',
            '[{"Gia": "1"}, null]',
            '[{"Gia": NaN}]',
            '{"Gia": "1"}',
            '{"Gia": {"first": "1"}}',
            "[" * 100_000,
            "12",
            " ",
        ],
        "unreadable",
    ),
}


@pytest.mark.parametrize(
    ("file_format", "cases"), [("csv", CSV_CASES), ("json", JSON_CASES)]
)
def test_read_document_loads_or_rejects_entire_file(file_format, cases):
    for body, outcome in cases.items():
        expected = (outcome, []) if isinstance(outcome, str) else ("loaded", outcome)
        assert read_document(file_format, body, COLUMNS) == expected, body[:80]


def parse_csv_reference(body: str) -> list[list[str]] | None:
    """Parse CSV rows one character at a time. Return None if a quote is unclosed."""
    rows, row, field, state = [], [], "", "start"
    text = body.removeprefix(BOM) + "\r\n"
    for char, next_char in zip(text, text[1:] + " "):
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == "," or (char == "\n" and (row or state != "start")):
            row, field, state = [*row, field], "", "start"
            if char == "\n":
                rows, row = [*rows, row], []
        elif char != "\n" and char + next_char != "\r\n":
            field, state = field + char, "plain"
    return None if state == "quoted" else rows


def parse_records_reference(file_name: str, body: str | None) -> list[dict] | None:
    if not body:
        return []
    if file_name.endswith(".csv"):
        rows = parse_csv_reference(body)
        if rows is None or any(len(row) > len(rows[0]) for row in rows):
            return None
        return [
            {k: v for k, v in zip(rows[0], row) if v not in MISSING_TOKENS}
            for row in rows[1:]
        ]
    try:
        document = json.loads(body, parse_int=str)
    except ValueError:
        return None
    if isinstance(document, list):
        return document
    indexes = sorted({index for cells in document.values() for index in cells}, key=int)
    return [
        {key: cells.get(index) for key, cells in document.items()} for index in indexes
    ]


def test_random_csv_matches_reference_parser():
    rng = random.Random(11)
    for _ in range(5000):
        body = "gia,gia_m2\n" + "".join(rng.choices('aa",\n\r ', k=rng.randrange(12)))
        expected = parse_records_reference("made-up.csv", body)
        status, records = read_document("csv", body, COLUMNS)
        assert (status == "unreadable") == (expected is None), body
        assert records == [
            [record.get(name) for name in COLUMNS] for record in expected or ()
        ], body


def test_sample_files_match_reference_parser(spark, medium_tables):
    expected = {"csv": [], "json": []}
    expected_report = []
    for file_id, file_name, body in to_tuples(
        run_duckdb(medium_tables, "FROM listing_files")
    ):
        file_format = file_name.rpartition(".")[2]
        if file_format not in expected:
            expected_report.append((file_id, None, "unsupported", 0))
            continue
        records = parse_records_reference(file_name, body)
        status = "unreadable" if records is None else "loaded" if records else "empty"
        expected_report.append((file_id, file_format, status, len(records or ())))
        for row_number, record in enumerate(records or (), 1):
            normalized = {
                key.strip().lower().replace("/", "_"): cell
                for key, cell in record.items()
            }
            expected[file_format].append(
                (file_id, row_number, *map(normalized.get, RAW_COLUMNS))
            )

    assert_rows_equal(files.load_csv_files(spark, medium_tables), expected["csv"])
    assert_rows_equal(files.load_json_files(spark, medium_tables), expected["json"])
    assert_rows_equal(files.file_load_report(spark, medium_tables), expected_report)


def test_write_csv_round_trips_strings_and_overwrites_output(spark, tmp_path):
    alphabet = ["a", '"', "\\", "\r", "\n", ",", " ", "\0", "#", BOM]
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [
        (n, text, text)
        for n, text in enumerate([*texts, "N/A", "007", "ỷ" * 50_000, None])
    ]
    input_df = spark.createDataFrame(rows, "id long, middle string, last string")
    path = tmp_path / "new" / "folders"
    sinks.write_csv(input_df.limit(5), str(path))
    sinks.write_csv(input_df, str(path))

    assert_rows_equal(sinks.read_written_csv(spark, str(path), input_df.schema), rows)
    parts = (
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in path.glob("*.csv")
    )
    stdlib_values = {
        row["id"]: row["last"] for part in parts for row in csv.DictReader(part)
    }
    assert stdlib_values == {str(n): text or "" for n, text, _ in rows}


@pytest.mark.parametrize("target", ["", "thesis.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(FileExistsError):
        sinks.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "thesis.txt").read_text() == "the only copy"


def test_unrelated_file_among_part_files_prevents_overwrite(spark, tmp_path):
    for name in [*(f"part-{index:05d}.csv" for index in range(200)), "notes.txt"]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match="notes"):
        sinks.write_csv(spark.range(1), str(tmp_path))


FIRST = '{"a": 1, "d": true, "e": "x, \\"y\\""}'
SECOND = '{"a": 2, "b.c": 2.5, "d": false}'
TABLE_FILES = {
    "table.csv": 'a,b.c,d,e\n1,N/A,True,"x, ""y"""\n2,2.5,false,\n',
    "records.json": f"[{FIRST},\n {SECOND}]",
    "lines.json": f"{FIRST}\r\n\n{SECOND}\n",
    "columns.json": (
        '{"a": {"0": 1, "1": 2}, "b.c": {"0": null, "1": 2.5}, "d": {"0": true, "1": false},'
        ' "e": {"0": "x, \\"y\\""}}'
    ),
}


@pytest.mark.parametrize("by_line", [False, True])
def test_read_json_preserves_strings_and_numeric_precision(spark, tmp_path, by_line):
    record = {
        "id": 2**63 - 1,
        "code": "007",
        "ratio": 0.1 + 0.2,
        "note": "",
        "gap": None,
    }
    (tmp_path / "one.json").write_text(json.dumps(record))
    assert read_json(spark, str(tmp_path), by_line).first().asDict() == record


@pytest.mark.parametrize(
    "body",
    [
        *(
            f"[{FIRST},",
            f"{FIRST}\n{SECOND[:-1]}",
            "[1]",
            "7",
            f'{{"data": [{FIRST}]}}',
            "[]\n[]",
        ),
        *(
            f"[{FIRST}] extra",
            "[], [{}]]",
            f"{FIRST}, {FIRST}",
            '[{"a": NaN}]',
            "[{}, null]",
        ),
        *('{"a": {"first": 1}}', '{"a": {"0": 1}, "b": 2}'),
    ],
)
def test_read_json_rejects_malformed_or_unsupported_layouts(spark, tmp_path, body):
    (tmp_path / "table.json").write_text(body)
    with pytest.raises(SparkRuntimeException, match="table.json is broken"):
        read_json(spark, str(tmp_path))


def test_read_json_widens_types_without_data_loss(spark, tmp_path):
    first_record = '{"n": 1, "huge": 99999999999999999999, "mixed": 1, "inner": [1, {"x": 2}], "n": 2}'
    (tmp_path / "table.json").write_text(
        f'[{first_record}, {{"n": 3.0, "huge": 1, "mixed": "a"}}]'
    )
    expected = [(2.0, "9" * 20, "1", '[1,{"x":2}]'), (3.0, "1", "a", None)]
    assert_rows_equal(
        read_json(spark, str(tmp_path)).select("n", "huge", "mixed", "inner"), expected
    )


def test_json_lines_file_is_split_across_tasks_in_mixed_layout_input(spark, tmp_path):
    lines = "".join(f'{{"a": {n}}}\r\n' for n in range(3000))
    (tmp_path / "all 100% lines.json").write_text(f"{BOM}{lines}\n{{}}")
    (tmp_path / "columns.json").write_text('{"a":\n{"0": -1, "1": -2}}')
    (tmp_path / "records.json").write_text('[\n{"a": -3}\n]')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        result_df = read_json(spark, str(tmp_path))
    # Each task that parses records writes its own file.
    assert len(result_df.inputFiles()) > 5
    assert_rows_equal(result_df, [(n,) for n in [*range(-3, 3000), None]])


@pytest.mark.parametrize("last", [SECOND[:-1], '{"a": {"0": 1}}'])
def test_read_json_fails_on_single_malformed_or_nested_line(spark, tmp_path, last):
    (tmp_path / "lines.json").write_text(f"{FIRST}\n{SECOND}\n{last}")
    with pytest.raises(SparkRuntimeException, match="no flat JSON table"):
        read_json(spark, str(tmp_path))


def test_clean_delivered_files_matches_clean_listings(spark, small_tables):
    distinct_files_sql = (
        "SELECT min(file_id), file_name, body FROM listing_files GROUP BY ALL"
    )
    record_keys, records = [], []
    for file_id, file_name, body in to_tuples(
        run_duckdb(small_tables, distinct_files_sql)
    ):
        _, file_records = read_document(file_name.rpartition(".")[2], body, RAW_COLUMNS)
        record_keys += [(file_id, index + 1) for index in range(len(file_records))]
        records += file_records
    schema = ", ".join(f"{name} string" for name in ("listing_id", *RAW_COLUMNS))
    raw_df = spark.createDataFrame(
        [(str(n), *record) for n, record in enumerate(records)], schema
    )
    expected = [
        (*record_keys[n], *values)
        for n, *values in to_tuples(clean_listings(raw_df).table)
    ]
    assert_rows_equal(files.clean_delivered_files(spark, small_tables), expected)
