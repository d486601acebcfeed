"""Tests for JSON documents split across tasks. All files, valid or malformed, are synthetic."""

import gzip
import json
import math
import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException

from flatwise.sources import json_tables
from flatwise.sources.json_fragments import scan_pieces, split_json
from flatwise.sources.json_tables import read_json
from tests.support import RowCounter, assert_rows_equal, run_duckdb, get_physical_plan
from tests.test_large_csv import with_split_size
from tests.test_sources import BOM

RNG = random.Random(3)


def random_edge_case_text():
    return "".join(RNG.choices('ỷ"",,\\\\[]{}: \n', k=RNG.randrange(6)))


def random_document():
    def random_value():
        return RNG.choice(
            [
                random_edge_case_text(),
                random_edge_case_text(),
                1.5,
                None,
                [1, {"x": "]", "y": 2}],
            ]
        )

    names = [f"{random_edge_case_text()}{n}]" for n in range(3)]
    rows = range(RNG.randrange(8))
    if RNG.random() < 0.5:
        content = [{name: random_value() for name in names} for _ in rows]
    else:
        content = {name: {row: random_value() for row in rows} for name in names}
    return json.dumps(content, indent=RNG.choice([None, 1]), ensure_ascii=False)


def damaged(text):
    offset = RNG.randrange(len(text) + 1)
    return (
        text[:offset]
        + RNG.choice(["", *',,"]}[{\\'])
        + text[offset + RNG.randrange(2) :]
    )


def parsed(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


VALID_DOCUMENTS = [random_document() for _ in range(40)]
MALFORMED_DOCUMENTS = [
    *(text for text in map(damaged, VALID_DOCUMENTS * 2) if parsed(text) is None),
    *("[{},{},]", "[,{},{}]", "[{},,{}]", "[{},{}],", "[{},{}],[{},{}]", "[{},{}"),
    *('{"a":{"0":1,"1":2,}}', '{"a":{,"0":1}}', '{"a":{"0":1,"1":2},}'),
]


@pytest.fixture(scope="module")
def fragments(spark, tmp_path_factory):
    """Map each document to its fragments, split at every possible point with 64 bytes per task."""
    folder = tmp_path_factory.mktemp("documents")
    texts = sorted({*VALID_DOCUMENTS, *MALFORMED_DOCUMENTS})
    for n, text in enumerate(texts):
        (folder / f"{n}.json").write_bytes((BOM * (n % 2) + text).encode())
    fragments_by_text = defaultdict(list)
    with with_split_size(spark, 64):
        for row in sorted(split_json(spark, str(folder), 0, 1).collect()):
            fragments_by_text[texts[int(Path(urlsplit(row.file).path).stem)]].append(
                row
            )
    return fragments_by_text


def test_fragments_reassemble_into_original_document(fragments):
    for text in VALID_DOCUMENTS:
        document, parts = json.loads(text), [
            json.loads(row.text) for row in fragments[text]
        ]
        if isinstance(document, list):
            assert sum(parts, []) == document
            continue
        columns = defaultdict(dict)
        for row, part in zip(fragments[text], parts):
            for position, name in enumerate(part, start=row.first_place):
                columns[position, name] |= part[name]
        assert columns == {
            (position, name): document[name] for position, name in enumerate(document)
        }
    assert sum(len(fragments[text]) for text in VALID_DOCUMENTS) > 2 * len(
        VALID_DOCUMENTS
    )


def test_splitting_does_not_mask_malformed_json(fragments):
    for text in MALFORMED_DOCUMENTS:
        assert any(parsed(row.text) is None for row in fragments[text]), text


def test_sample_table_round_trips_through_large_files_of_each_layout(
    spark, small_tables, tmp_path
):
    def nullify_nonfinite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    listings = run_duckdb(small_tables, "FROM typed_listings")
    records = [
        {name: nullify_nonfinite(cell) for name, cell in row.items()}
        for row in listings.to_pylist()
    ]
    columns = {
        name: dict(enumerate(row[name] for row in records)) for name in records[0]
    }
    (tmp_path / "records.json").write_text(json.dumps(records))
    (tmp_path / "columns.json").write_text(json.dumps(columns, indent=2))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records[:200])))
    (tmp_path / "small.json").write_text(json.dumps(records[:3]))
    with with_split_size(spark, 50_000):
        result_df = read_json(spark, str(tmp_path), whole_file_bytes=40_000)
    assert result_df.columns == listings.column_names
    expected = [*records, *records, *records[:200], *records[:3]]
    assert_rows_equal(result_df, [tuple(row.values()) for row in expected], tolerance=0)


def test_truncated_large_file_fails_entire_read(spark, tmp_path):
    (tmp_path / "table.json").write_text(
        json.dumps({"a": dict(enumerate(range(500)))})[:-1]
    )
    with pytest.raises(SparkRuntimeException, match="table.json is broken"):
        read_json(spark, str(tmp_path), whole_file_bytes=1000)


@pytest.mark.parametrize("indexes, n_shuffled", [((0, 7), 0), ((7, 0), 2)])
def test_columns_are_shuffled_only_if_their_indexes_differ(
    spark, tmp_path, monkeypatch, indexes, n_shuffled
):
    original_records = json_tables._records
    shuffled_counts = []

    def records_spy(pieces):
        shuffled_counts.append(pieces.filter("place IS NOT NULL").count())
        return original_records(pieces)

    monkeypatch.setattr(json_tables, "_records", records_spy)
    columns = {
        "a": {0: 1.5, 7: None},
        "b": {index: f"row {index}" for index in indexes},
    }
    (tmp_path / "columns.json").write_text(json.dumps(columns))
    assert_rows_equal(
        read_json(spark, str(tmp_path)), [(1.5, "row 0"), (None, "row 7")]
    )
    assert shuffled_counts == [n_shuffled]


def make_counting_scan(counter):
    def scan(spark, path, separator):
        pieces_df = scan_pieces(spark, path, separator)
        return counter.watch(pieces_df) if separator == "\n" else pieces_df

    return scan


def test_files_without_multiline_documents_are_scanned_once(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "lines.json").write_text(
        "".join(f'{{"a": {n}}}\n' for n in range(2000))
    )
    (tmp_path / "records.json").write_text('[{"a": -1}]\n')
    (tmp_path / "columns.json").write_text('{"a": {"0": -2}}')
    counter = RowCounter(spark)
    monkeypatch.setattr(json_tables, "scan_pieces", make_counting_scan(counter))
    with with_split_size(spark, 64):
        assert_rows_equal(
            read_json(spark, str(tmp_path)), [(n,) for n in range(-2, 2000)]
        )
    assert round(counter.rows.value / 2002) == 1


@pytest.mark.parametrize(
    "body, rows",
    [
        *(("", []), ("[]", []), ("{}", []), ("\n{}\n\n", []), ("{}\n{}", [None, None])),
        (f'{BOM}[{{"a": 1}}, {{"a": 1}}]', [1, 1]),
        ('{"a": null}\r\n\r\n', [None]),
        ('[\n{"a": 1},\n{"a": 2}\n]', [1, 2]),
        ('{"a":\n{"0": 1}\n}', [1]),
    ],
)
def test_edge_case_file_alongside_json_lines_is_read_whole(spark, tmp_path, body, rows):
    (tmp_path / "lines.json").write_text('{"a": 7}\n' * 20)
    (tmp_path / "odd.json").write_bytes(body.encode())
    assert_rows_equal(
        read_json(spark, str(tmp_path)), [(value,) for value in [7] * 20 + rows]
    )


@pytest.mark.parametrize("body", ['{"a": 1}\n' * 50, json.dumps([{"a": 1}] * 50)])
def test_layout_detection_ignores_compressed_file_size(spark, tmp_path, body):
    (tmp_path / "table.json.gz").write_bytes(gzip.compress(body.encode()))
    assert_rows_equal(read_json(spark, str(tmp_path)), [(1,)] * 50)


def test_schema_inference_does_not_rescan_records_with_same_fields(
    spark, tmp_path, monkeypatch
):
    first = {
        "whole": 1,
        "late fraction": 1,
        "huge": 1,
        "flag": None,
        "mixed": True,
        "gap": None,
    }
    last = first | {"late fraction": 0.5, "huge": 2**63, "flag": False, "mixed": 1}
    (tmp_path / "lines.json").write_text(
        "\n".join(map(json.dumps, [first] * 500 + [last]))
    )
    counter = RowCounter(spark)
    monkeypatch.setattr(
        json_tables, "_records", counter.watch_results(json_tables._records)
    )
    with with_split_size(spark, 64):
        result_df = read_json(spark, str(tmp_path))
    assert counter.rows.value == 0 and "array_position" not in get_physical_plan(
        result_df
    )
    types = ("bigint", "double", "string", "boolean", "string", "string")
    assert result_df.dtypes == list(zip(first, types))
    rows = [(1, 1.0, "1", None, "true", None)] * 500 + [
        (1, 0.5, str(2**63), False, "1", None)
    ]
    assert_rows_equal(result_df, rows)


@pytest.mark.parametrize(
    "body, types, rows",
    [
        (
            '{"a": 1}\n{"a": 1, "b": 2}',
            {"a": "bigint", "b": "bigint"},
            [(1, None), (1, 2)],
        ),
        (
            '{"a": 1, "b": ""}\n{"b": "", "a": 1}',
            {"a": "bigint", "b": "string"},
            [(1, "")] * 2,
        ),
        (
            '{"a": "x", "a": 1}\n{"a": "x", "a": null}',
            {"a": "string"},
            [("1",), (None,)],
        ),
        (
            '{"a": {"0": 1, "00": 2.5, "1": null, "01": 3}}',
            {"a": "double"},
            [(1.0,), (3.0,)],
        ),
    ],
)
def test_handles_mismatched_or_duplicate_fields_and_indexes(
    spark, tmp_path, body, types, rows
):
    (tmp_path / "table.json").write_text(body)
    result_df = read_json(spark, str(tmp_path))
    assert result_df.dtypes == list(types.items())
    assert_rows_equal(result_df, rows)


def test_wide_table_keeps_all_columns_up_to_max_columns(spark, tmp_path):
    record = {f"c{n}": n for n in range(150)}
    (tmp_path / "table.json").write_text(json.dumps([record]))
    assert read_json(spark, str(tmp_path)).first().asDict() == record
    with pytest.raises(ValueError, match="more than 149 columns"):
        read_json(spark, str(tmp_path), max_columns=149)


def test_multiline_file_does_not_trigger_reparsing_of_other_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "lines.json").write_text('{"a": 7}\n' * 50)
    (tmp_path / "indented.json").write_text('[\n{"a": 1},\n{"a": 2}\n]')
    (tmp_path / "large.json").write_text(json.dumps([{"a": 3}] * 200 + [{}]))
    counter = RowCounter(spark)
    monkeypatch.setattr(
        json_tables, "_or_fail", counter.watch_results(json_tables._or_fail)
    )
    result_df = read_json(spark, str(tmp_path), whole_file_bytes=1000)
    assert_rows_equal(
        result_df, [(value,) for value in [7] * 50 + [1, 2] + [3] * 200 + [None]]
    )
    assert counter.rows.value == 2 + 201
