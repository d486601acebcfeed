"""Encoding and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping

from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class WarcFormatError(ValueError):
    """Raised when WARC data is malformed or truncated."""


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Read headers up to the blank line, lowercasing names and unfolding continuation lines."""
    fields, name = {}, ""
    while (line := stream.readline()) not in (CRLF, b"\n"):
        if not line:
            raise WarcFormatError("the header is cut off")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_number(text: str | bytes | None, base: int = 10) -> int:
    """Parse a length or segment number, which must be in the range [0, 2**31)."""
    try:
        value = int(text, base)
    except (TypeError, ValueError):
        value = -1
    if not 0 <= value < 1 << 31:
        raise WarcFormatError("a length or number is missing or malformed")
    return value


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a response with chunked transfer encoding, or only its header if `payload` is None."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Transfer-Encoding": "chunked",
    }
    header = _encode_header("HTTP/1.1 200 OK", fields)
    if payload is None:
        return header
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [header, *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, stripping any chunk framing, chunk extensions and trailers."""
    stream = io.BytesIO(response)
    if not stream.readline().startswith(b"HTTP/"):
        raise WarcFormatError("the block is no HTTP response")
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size := parse_number(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(size))
        if stream.readline() not in (CRLF, b"\n"):
            raise WarcFormatError("a chunk does not have its stated size")
    return b"".join(chunks)


def _encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + CRLF * 2
    )


def encode_record_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield an encoded record, with continuation records if its block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield _encode_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield _encode_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_no, pos in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_no}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": (
                len(block) if pos + segment_bytes >= len(block) else None
            ),
        }
        yield _encode_record(continuation, block[pos : pos + segment_bytes])


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (fields, block) per record of a plain or gzipped archive; raise at the first error."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(_GzipStreamReader(stream))
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("no record starts where one should")
        fields = _read_fields(stream)
        length = parse_number(fields.get("content-length"))
        if len(block := stream.read(length)) < length:
            raise WarcFormatError("a record is cut off")
        yield fields, block


class _GzipStreamReader(io.RawIOBase):
    """Multi-member gzip stream. Minimal read-ahead keeps data before any corruption readable."""

    def __init__(self, compressed: io.BytesIO) -> None:
        self._file = gzip.GzipFile(fileobj=compressed)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto1(buffer)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise WarcFormatError(f"the compression is broken: {error}") from error
