"""Read a flat JSON table, inferring its layout and schema from the files."""

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_size,
    arrays_overlap,
    arrays_zip,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    forall,
    from_json,
    get,
    inline,
    isnull,
    lit,
    ltrim,
    map_entries,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    zeroifnull,
)

from flatwise.functions.columns import let, literal_array
from flatwise.operators.joins import join_lookup
from flatwise.runtime.storage import materialize_summary, delete_staged, stage
from flatwise.sources.json_fragments import scan_pieces, split_json

MAX_JSON_COLUMNS = 10_000

# Larger documents are split. The target fragment size is this limit divided by the fragment count.
MAX_WHOLE_FILE_BYTES = 16 << 20
_FRAGMENT_COUNT = 16

# Every task reports metrics per observed column, so wider tables are reread to infer types instead.
_MAX_OBSERVED_COLUMNS = 100

_RECORD_TYPE = "map<string,variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class _InferredColumn(NamedTuple):
    """A column with its highest position (`place`) in any record and its values' `types`."""

    place: int
    name: str
    types: Collection[str | None]

    @property
    def narrowest_type(self) -> str:
        types = set(self.types) - {None}
        if len(types) == 1:
            return types.pop()
        return "double" if types == {"long", "double"} else "string"


def _trim_text() -> Column:
    return btrim("text", lit(" \t\r"))


def _as_single_line_documents(lines: DataFrame) -> DataFrame:
    """Like `_assemble_documents`, but skip its scan by assuming no document is multiline."""
    is_entire_file = (col("file_size") - octet_length("text")).isin(0, 1)
    return lines.select("file", "text", (~is_entire_file).alias("is_line"))


def _assemble_documents(lines: DataFrame) -> DataFrame:
    """Return one `text` row per line for JSON Lines files (`is_line`) and one per file otherwise.

    Within one document, a line that ends an object is never followed by one that starts another. So
    a file is JSON Lines if all its lines start with a brace and at least two end with one.
    """
    trimmed = _trim_text()
    is_json_lines = bool_and(trimmed.startswith("{")) & (
        count_if(trimmed.endswith("}")) > 1
    )
    layouts = lines.groupBy("file").agg(
        is_json_lines.alias("is_line"),
        (is_json_lines | (count("*") == 1)).alias("is_whole"),
    )
    lines_with_layout = join_lookup(lines, materialize_summary(layouts), ["file"])
    sortable_line = struct("block_start", monotonically_increasing_id(), "text").alias(
        "place"
    )
    file_text = array_join(sort_array(collect_list("place")).text, "\n")
    lines_by_file = (
        lines_with_layout.filter("NOT is_whole")
        .select("file", sortable_line)
        .groupBy("file")
    )
    single_line_documents = lines_with_layout.filter("is_whole").select(
        "file", "text", "is_line"
    )
    return single_line_documents.union(lines_by_file.agg(file_text, lit(False)))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return scan_pieces(spark, path, "\n").filter(_trim_text() != "")


def _read_lines_and_fragments(
    spark: SparkSession, path: str, whole_file_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Read large documents as fragments (None if there are none) and all other files as lines."""
    size = col("file_size")
    lines = _lines(spark, path)
    # Split on colons: a document may be one very long line, but every layout has a colon per cell.
    large_file_segments = scan_pieces(spark, path, ":").filter(size > whole_file_bytes)
    has_record_boundary = col("text").rlike(r"\}[ \t\r]*+\n\s*+\{")
    max_size, max_json_lines_size = large_file_segments.agg(
        F.max(size), F.max(when(has_record_boundary, size))
    ).first()
    if max_size == max_json_lines_size:
        return lines, None
    threshold_bytes = max_json_lines_size or whole_file_bytes
    fragments = split_json(
        spark, path, threshold_bytes, max(whole_file_bytes // _FRAGMENT_COUNT, 1)
    )
    fragments = fragments.selectExpr("file", "text", "false AS is_line", "first_place")
    return lines.filter(size <= threshold_bytes), fragments


def _parse_with_sentinel(kind: str, sentinel: str, prefix_pattern: str) -> Column:
    """Parse `text` as the first element of an array of type `kind`, or return null on a mismatch.

    Spark stops parsing after one value. Appending a sentinel lets `_extract_single_value` detect
    trailing content.
    """
    wrapped_text = concat(lit("["), "text", lit(f",{sentinel}]"))
    is_candidate = col("text").rlike(rf"\A\s*{prefix_pattern}")
    return when(
        is_candidate, from_json(wrapped_text, f"array<{kind}>", _STRICT_JSON_OPTIONS)
    )


def _extract_single_value(parsed: Column, sentinel: str) -> Column:
    """Return the value from `_parse_with_sentinel` if only the sentinel follows it, else null."""
    return when(
        (F.size(parsed) == 2) & (to_json(get(parsed, 1)) == sentinel), get(parsed, 0)
    )


def _infer_column_type(found: Column) -> Column:
    """Map the variant type `found` to the narrowest lossless column type.

    Null values have no type, and names that are already column types pass through unchanged.
    """
    is_fraction = found.startswith("DECIMAL") & ~found.rlike(r"\((19|[23][0-9]),0\)")
    return (
        when(found.isin("long", "boolean", "double"), found)
        .when(found == "BIGINT", "long")
        .when(found == "BOOLEAN", "boolean")
        .when((found == "DOUBLE") | is_fraction, "double")
        .when(found != "VOID", "string")
    )


def _build_cell(name: Column, value: Column) -> Column:
    """Build a (`name`, `type`, `text`) struct. Nested types are reduced to ARRAY or OBJECT."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return struct(
        name.alias("name"),
        variant_type.alias("type"),
        value.cast("string").alias("text"),
    )


def _parse_cells(documents: DataFrame, fragments: DataFrame | None = None) -> DataFrame:
    """Parse one row of `cells` per record, or per column that still needs transposing to records.

    A column has its position in the file (`place`) and the row `indexes` of its cells. An unsplit
    file whose columns all list the same distinct indexes is transposed directly, without a shuffle.
    Text that is neither a table nor a flat record yields one row with null `cells`.
    """
    texts = documents.withColumn("first_place", lit(None).cast("int"))
    if fragments is not None:
        texts = texts.union(fragments)
    record_sentinel = f'{{"{uuid.uuid4().hex}":{{}}}}'
    sentinels = {"records": f"[{record_sentinel}]", "columns": record_sentinel}
    parse_attempts = texts.withColumns(
        {
            "records": _parse_with_sentinel(
                f"array<{_RECORD_TYPE}>", sentinels["records"], r"\["
            ),
            "columns": when(
                ~col("is_line"),
                _parse_with_sentinel(
                    f"map<string,{_RECORD_TYPE}>", sentinels["columns"], r"\{"
                ),
            ),
        }
    )
    parsed_documents = parse_attempts.withColumns(
        {
            name: _extract_single_value(col(name), sentinel)
            for name, sentinel in sentinels.items()
        }
    )

    def build_cell_group(
        cells: Column, position: Column | None = None, indexes: Column | None = None
    ) -> Column:
        position = lit(position).cast("int")
        indexes = lit(indexes).cast("array<string>")
        return struct(
            cells.alias("cells"), position.alias("place"), indexes.alias("indexes")
        )

    def record_to_cells(record: Column) -> Column:
        return transform(map_entries(record), lambda e: _build_cell(e.key, e.value))

    def build_column_group(entry: Column, position: Column) -> Column:
        cells = transform(
            map_values(entry.value), lambda value: _build_cell(entry.key, value)
        )
        return build_cell_group(
            cells, zeroifnull("first_place") + position, map_keys(entry.value)
        )

    def has_row_indexes(cells: Column) -> Column:
        return forall(map_keys(cells), lambda index: index.rlike(r"\A[0-9]+\z"))

    def null_if_nested(cells: Column) -> Column:
        return when(~arrays_overlap(cells.type, lit(["ARRAY", "OBJECT"])), cells)

    def extract_flat_cells(parsed: Column) -> Column:
        return let(
            record_to_cells(_extract_single_value(parsed, record_sentinel)),
            null_if_nested,
        )

    names = map_keys("columns")
    columns = map_values("columns")
    indexes = map_keys(get(columns, 0))

    def build_row_group(_: Column, row_position: Column) -> Column:
        return build_cell_group(
            transform(
                names,
                lambda name, i: _build_cell(name, map_values(columns[i])[row_position]),
            )
        )

    distinct_indexes = array_distinct(
        transform(indexes, lambda index: ltrim(index, lit("0")))
    )
    is_aligned = (
        isnull("first_place")
        & has_row_indexes(get(columns, 0))
        & forall(columns, lambda cells: map_keys(cells) == indexes)
        & (F.size(distinct_indexes) == F.size(indexes))
    )
    is_record_array = ~col("is_line") & forall(
        "records", lambda record: record.isNotNull()
    )
    cell_groups = (
        when(
            is_record_array,
            transform(
                "records", lambda record: build_cell_group(record_to_cells(record))
            ),
        )
        .when(is_aligned, transform(indexes, build_row_group))
        .when(
            forall(map_values("columns"), has_row_indexes),
            transform(map_entries("columns"), build_column_group),
        )
        .otherwise(
            array(
                build_cell_group(
                    let(
                        _parse_with_sentinel(_RECORD_TYPE, record_sentinel, r"\{"),
                        extract_flat_cells,
                    )
                )
            )
        )
    )
    return parsed_documents.select("file", inline(cell_groups))


def _or_fail(pieces: DataFrame) -> DataFrame:
    parse_error = raise_error(
        concat("file", lit(" is broken or holds no flat JSON table"))
    )
    return pieces.withColumn("cells", coalesce("cells", parse_error))


def _has_cells() -> Column:
    return zeroifnull(array_size("cells.name")) > 0


def _stage_and_observe(pieces: DataFrame, names: list[str]) -> tuple[DataFrame, dict]:
    """Stage the parsed rows and return them with the metrics observed during the write.

    `have_cells` is true if every row has cells, and `are_alike` if every row is a record with
    exactly the fields `names`. In that case, `types` lists the types inferred for each field.
    """
    type_sets = (
        expr(f"collect_set(get(cells, {position}).type)")
        for position in range(len(names))
    )
    has_expected_fields = isnull("place") & (col("cells.name") == literal_array(names))
    observation = Observation()
    observed = pieces.observe(
        observation,
        bool_and(_has_cells()).alias("have_cells"),
        bool_and(has_expected_fields).alias("are_alike"),
        transform(
            array(*type_sets), lambda type_set: transform(type_set, _infer_column_type)
        ).alias("types"),
    )
    return stage(observed, "json-pieces"), observation.get


def _reread_unparsed_files(
    pieces: DataFrame, lines: DataFrame, fragments: DataFrame | None
) -> DataFrame:
    """Reread, with layout detection, each file that produced a row without cells.

    An unparsed line may be part of a multiline document. Likewise, only the file's layout
    determines whether {} is an empty record or a table without columns.
    """
    files = materialize_summary(pieces.filter(~_has_cells()).select("file").distinct())
    documents = _assemble_documents(join_lookup(lines, files, ["file"]))
    matched_fragments = (
        None if fragments is None else join_lookup(fragments, files, ["file"])
    )
    reparsed = stage(
        _or_fail(_parse_cells(documents, matched_fragments)), "json-pieces"
    )
    return join_lookup(pieces, files, ["file"], "left_anti").union(reparsed)


def _read_and_stage_cells(
    spark: SparkSession, path: str, by_line: bool, whole_file_bytes: int
) -> tuple[DataFrame, list[_InferredColumn] | None]:
    """Stage `_parse_cells` output for all files, in one scan if each line is a record or document.

    That scan also infers the columns, provided that all records list the same distinct names.
    """
    if by_line:
        lines = _lines(spark, path).selectExpr("file", "text", "true AS is_line")
        return stage(_or_fail(_parse_cells(lines)), "json-pieces"), None
    lines, fragments = _read_lines_and_fragments(spark, path, whole_file_bytes)
    cell_groups = _parse_cells(_as_single_line_documents(lines), fragments)
    (names,) = cell_groups.select(array_distinct("cells.name")).first() or [None]
    if not names:
        return (
            stage(
                _or_fail(_parse_cells(_assemble_documents(lines), fragments)),
                "json-pieces",
            ),
            None,
        )
    staged, metrics = _stage_and_observe(cell_groups, names[:_MAX_OBSERVED_COLUMNS])
    if not metrics["have_cells"]:
        return _reread_unparsed_files(staged, lines, fragments), None
    columns = list(map(_InferredColumn, range(len(names)), names, metrics["types"]))
    return staged, columns if metrics["are_alike"] else None


def _records(pieces: DataFrame) -> DataFrame:
    """Return each record's `cells`, grouping column-oriented cells by file and row index."""
    column_groups = pieces.filter("place IS NOT NULL")
    if column_groups.isEmpty():
        return pieces.select("cells")
    # If a column has duplicate indexes, column type and then text break the tie for the last cell.
    cell = (
        col("cells")
        .withField("type", _infer_column_type(col("cells.type")))
        .alias("cells")
    )
    transposed = (
        column_groups.select("file", "place", inline(arrays_zip("indexes", "cells")))
        .groupBy("file", ltrim("indexes", lit("0")))
        .agg(sort_array(collect_list(struct("place", cell))).cells.alias("cells"))
    )
    record_groups = pieces.filter("place IS NULL").select("cells")
    records = stage(record_groups.union(transposed.select("cells")), "json-records")
    delete_staged(pieces)
    return records


def _infer_columns(records: DataFrame, limit: int) -> list[_InferredColumn]:
    """Infer up to `limit` columns from records whose field names may differ."""
    column_stats = (
        records.select(posexplode("cells").alias("place", "cell"))
        .groupBy("cell.name", "cell.type")
        .agg(F.max("place").alias("place"))
        .groupBy("name")
        .agg(F.max("place"), collect_set(_infer_column_type(col("type"))))
    )
    return sorted(
        _InferredColumn(position, name, types)
        for name, position, types in column_stats.take(limit)
    )


def read_json(
    spark: SparkSession,
    path: str,
    by_line: bool = False,
    max_columns: int = MAX_JSON_COLUMNS,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read files that each contain an array of records, a column-oriented object, or JSON Lines.

    Integer columns become long, other numeric columns double, boolean columns boolean, and the rest
    string; JSON strings are never coerced. Duplicate keys in a record keep the last value. A
    malformed file or unsupported layout fails the whole read.

    JSON Lines files are split across tasks; if all files are JSON Lines, set `by_line` to skip the
    layout detection scans. Any other file is split if it is larger than both the largest JSON Lines
    file and `whole_file_bytes`. Splitting does not affect the result. Multiline documents require
    additional scans.
    """
    cell_groups, observed_columns = _read_and_stage_cells(
        spark, path, by_line, whole_file_bytes
    )
    records = _records(cell_groups)
    columns = observed_columns or _infer_columns(records, max_columns + 1)
    if len(columns) > max_columns:
        raise ValueError(
            f"{path} has more than {max_columns} columns; raise max_columns"
        )

    if observed_columns:
        cells, positions = records.selectExpr("cells.text AS texts"), range(
            len(columns)
        )
    else:
        cells = records.selectExpr(
            "reverse(cells.name) AS names", "reverse(cells.text) AS texts"
        )
        positions = (
            array_position("names", column.name).cast("int") - 1 for column in columns
        )
    values = (
        get("texts", position).cast(column.narrowest_type).alias(column.name)
        for column, position in zip(columns, positions)
    )
    return cells.select(*values)
