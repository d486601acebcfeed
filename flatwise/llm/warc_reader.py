"""Read WARC files into a DataFrame, reassembling segmented records across files."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from flatwise.llm.warc_format import (
    WarcFormatError,
    extract_http_payload,
    parse_number,
    records,
)
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import stage

register_pickle_by_value(__name__)

# Maps each metadata column to its WARC header field.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_METADATA_COLUMNS = ("file", *_FIELDS)
_CONTENT_TYPE = pa.struct({"payload": pa.binary(), "problem": pa.string()})
_PARSED_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in (*_METADATA_COLUMNS, "origin_id")),
        *((name, pa.int64()) for name in ("segment_no", "total_length")),
        *_CONTENT_TYPE,
    ]
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1000


def _decode_block(
    block: bytes, record_type: str | None, content_type: str | None
) -> dict:
    """Decode a complete block into its `payload`, or report the parse error as `problem`."""
    if record_type == "revisit":
        return {}
    if record_type != "response" or not (content_type or "").startswith(
        "application/http"
    ):
        return {"payload": block}
    try:
        return {"payload": extract_http_payload(block)}
    except WarcFormatError as error:
        return {"problem": str(error)}


def _parse_file(path: str, archive: bytes) -> Iterator[dict]:
    """Yield one row per record in a file. Segment blocks are left undecoded."""
    try:
        for fields, block in records(archive):
            row = {name: fields.get(field) for name, field in _FIELDS.items()}
            row |= {"file": path, "page_id": row["page_id"] and unquote(row["page_id"])}
            if "warc-segment-number" not in fields:
                yield row | _decode_block(
                    block, row["record_type"], row["content_type"]
                )
                continue
            total_length = fields.get("warc-segment-total-length")
            yield row | {
                "origin_id": fields.get("warc-segment-origin-id", row["record_id"]),
                "segment_no": parse_number(fields["warc-segment-number"]),
                "total_length": (
                    None if total_length is None else parse_number(total_length)
                ),
                "payload": block,
            }
    except WarcFormatError as error:
        yield {"file": path, "problem": str(error)}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, _PARSED_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _PARSED_SCHEMA)


def _parse(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for path, archive in zip(batch["path"], batch["content"]):
            yield from _to_record_batches(_parse_file(path.as_py(), archive.as_py()))


def _reassemble(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, check completeness and decode the block."""

    @arrow_udf(from_arrow_type(_CONTENT_TYPE))
    def decode(
        blocks: pa.Array,
        record_types: pa.Array,
        content_types: pa.Array,
        errors: pa.Array,
    ) -> pa.Array:
        rows = zip(
            blocks.to_pylist(),
            record_types.to_pylist(),
            content_types.to_pylist(),
            errors.to_pylist(),
        )
        contents = [
            {"problem": error} if error else _decode_block(*row) for *row, error in rows
        ]
        return pa.array(contents, _CONTENT_TYPE)

    grouped = segments.groupBy("origin_id").agg(
        min_by(struct(*_METADATA_COLUMNS), struct("segment_no", "file")).alias("first"),
        sort_array(collect_set(struct("segment_no", "payload"))).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    block = array_join(col("parts.payload").cast("array<string>"), "").cast("binary")
    in_sequence = col("parts.segment_no") == sequence(
        lit(1).cast("long"), size("parts")
    )
    segment_error = (
        when(~in_sequence, "segments are missing or contradict each other")
        .when(col("total_length").isNull(), "the last segment is missing")
        .when(
            expr("total_length != length(block)"),
            "the segments have the wrong total length",
        )
    )
    content = decode("block", "first.record_type", "first.content_type", segment_error)
    return (
        grouped.withColumn("block", block)
        .select(col("first").withField("record_id", col("origin_id")), content)
        .toDF("first", "content")
        .select("first.*", "content.*")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under `path`, returning one row per logical record.

    The columns are `file`, `record_id`, `record_type`, `date`, `url`, `page_id`, `content_type`,
    `stated_digest`, `refers_to`, `payload` and `problem`. The payload is the body without transfer
    framing for HTTP responses, null for revisits, and the raw block for all other records.

    Segments may appear in any file and any order, and are deduplicated; only segments are
    shuffled. Errors are never silent: a record with missing segments, a wrong total length or
    invalid framing has a `problem` and no payload. A corrupt file yields the records before the
    corruption, then one row with the `problem`. Empty files yield no rows. Each task loads one
    whole file at a time, so files must be smaller than 2 GB.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    parsed = files.select("path", "content").mapInArrow(
        _parse, from_arrow_schema(_PARSED_SCHEMA)
    )
    parsed = stage(parsed, "records")
    unsegmented = parsed.where("segment_no IS NULL").select(
        *_METADATA_COLUMNS, *_CONTENT_TYPE.names
    )
    return unsegmented.unionByName(_reassemble(parsed.where("segment_no IS NOT NULL")))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` of the referenced record (null for non-revisits).

    `records` is scanned several times, so it should be materialized first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select("record_id", struct(*columns)).toDF(
        "refers_to", "original"
    )
    resolved = records.where(is_revisit).join(originals, "refers_to", "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
