"""Write web pages to WARC files, deduplicating identical payloads."""

import gzip
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from flatwise.functions.columns import column
from flatwise.llm.documents import text_or_empty
from flatwise.llm.sieve import BitmapFilter
from flatwise.llm.warc_format import build_http_response, encode_record_segments
from flatwise.runtime.filesystem import list_dir, rename
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import stage

register_pickle_by_value(__name__)

# The standard profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ROWS_AT_ONCE = 500
# Records are written in chunks of roughly equal size, so maxRecordsPerFile controls the file size.
_CHUNKS_PER_FILE = 128


@dataclass(frozen=True)
class ArchiveLayout:
    """WARC layout options. Segment and file sizes together bound a reader task's memory use."""

    # Smaller payloads are not deduplicated, since a revisit record would save no space.
    min_revisit_bytes: int = 100
    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    # Approximate compressed size at which a task rolls over to a new file.
    file_bytes: int = 64 << 20
    compression_level: int = 1


def _record_id(page_column: str) -> Column:
    """Derive a deterministic UUID from the page and digest, so task retries write the same ID."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    page_hash = md5(to_json(struct(col(page_column).alias("page"), "digest")))
    return regexp_replace(page_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with either its `payload` or the `original` page that it duplicates."""
    digests = pages.select("page", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("page").alias("original"), count("*").alias("n")
    )
    duplicate_digests = stage(groups.filter("n > 1").drop("n"), "payloads")
    digest_filter = BitmapFilter(duplicate_digests.select("digest"))
    is_revisit = (col("page") != col("original")) & (
        length("payload") >= min_revisit_bytes
    )
    deduplicated = (
        digest_filter.passing(pages)
        .join(duplicate_digests, "digest", "left")
        .select(
            "page",
            "digest",
            when(is_revisit, None).otherwise(col("payload")).alias("payload"),
            when(is_revisit, col("original")).alias("original"),
        )
        .dropDuplicates(["page", "digest"])
    )
    return digest_filter.rest(pages).unionByName(deduplicated, allowMissingColumns=True)


def _gzip_members(row: dict, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    """Encode a page as WARC records and yield one gzip member per record."""
    is_revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": row["page_id"] and quote(row["page_id"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = build_http_response(row["payload"], layout.chunk_bytes)
    for record in encode_record_segments(fields, block, layout.segment_bytes):
        yield gzip.compress(record, layout.compression_level, mtime=0)


def _chunk_members(members: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    """Concatenate whole members into chunks of at least `min_bytes`; the last may be smaller."""
    chunk = bytearray()
    for member in members:
        chunk += member
        if len(chunk) >= min_bytes:
            yield bytes(chunk)
            chunk.clear()
    if chunk:
        yield bytes(chunk)


def _as_line(members: bytes) -> bytes:
    """Strip the trailing zero byte, which the text writer adds back as the line separator.

    The text writer is used because it commits files atomically on any storage. The trailing byte is
    the high byte of the last gzip member's uncompressed size. It is nonzero for 16 MiB or more, in
    which case an empty member is appended first.
    """
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def write_warc(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    *,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to gzipped WARC files in a new directory, with UTF-8 HTML payloads.

    Among pages with identical payloads, the first by ID and then URL becomes a response record and
    the rest become revisits. Only these pages are shuffled. Long responses are split into
    continuation records. Files keep the names that Spark gives them; see `rename_to_warc_gz`.

    Null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and null IDs sort
    first. Characters not allowed in a URI are percent-encoded. Duplicate rows are written once, an
    empty DataFrame produces an empty archive, and other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = struct(column(id_column).alias("id"), column(url_column).alias("url"))
    payloads = pages.select(page, text_or_empty(html_column).cast("binary")).toDF(
        "page", "payload"
    )
    hashed = payloads.withColumn("digest", sha2("payload", 256))
    planned = _plan_records(hashed, layout.min_revisit_bytes).select(
        col("page.id").cast("string").alias("page_id"),
        "page.url",
        "digest",
        "payload",
        _record_id("page").alias("record_id"),
        when(col("original").isNotNull(), _record_id("original")).alias("refers_to"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for batch in batches
            for offset in range(0, len(batch), _ROWS_AT_ONCE)
            for row in batch.slice(offset, _ROWS_AT_ONCE).to_pylist()
            for member in _gzip_members(row, date, layout)
        )
        for chunk in _chunk_members(members, layout.file_bytes // _CHUNKS_PER_FILE):
            yield pa.record_batch({"line": [_as_line(chunk)]})

    lines = planned.mapInArrow(encode, "line binary")
    writer = lines.selectExpr("string(line)").write.option(
        "maxRecordsPerFile", _CHUNKS_PER_FILE
    )
    writer.text(path, compression="none", lineSep="\0")


def rename_to_warc_gz(spark: SparkSession, path: str) -> None:
    """Rename `write_warc` output files to `.warc.gz`, for tools that rely on the extension.

    `read_warc` does not require this. It costs one call per file, and a copy on object stores.
    """
    for name in list(list_dir(spark, path)):
        if name.startswith("part-") and name.endswith(".txt"):
            rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )
