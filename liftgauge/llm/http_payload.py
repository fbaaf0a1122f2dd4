"""Decode and parse archived HTTP response bodies, following browser behaviour."""

import codecs
import re
import zlib
from dataclasses import replace

from liftgauge.llm.html_text import ParsedPage, parse_html

# Default limit on decompressed body size, to guard against decompression bombs.
MAX_BODY_BYTES = 1 << 28

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets using a superset, and pages often rely on that.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
_GZIP_MAGIC = b"\x1f\x8b"
# Number of leading bytes that browsers scan for a charset declaration.
_PRESCAN_BYTES = 1024


def parse_payload(
    body: bytes,
    content_type: str,
    encodings: str,
    max_bytes: int | None = MAX_BODY_BYTES,
) -> ParsedPage | None:
    """Parse an HTTP body, or return None if it is neither HTML nor plain text.

    ``encodings`` lists the content encodings, then the transfer encodings, in the order applied.
    Raises ValueError if they cannot be decoded. A body that is truncated, or decompresses to more
    than ``max_bytes`` (None for no limit), returns a partial page with ``problem`` set.
    """
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain", ""):
        return None
    problem = None
    for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
        body, decode_problem = _decode_http_encoding(encoding, body, max_bytes)
        problem = problem or decode_problem
    text = _decode_text(body, content_type)
    if media_type == "text/plain":
        return ParsedPage(text, problem=problem)
    is_html = media_type or text.lstrip().startswith("<")
    return replace(parse_html(text), problem=problem) if is_html else None


def _decode_http_encoding(
    encoding: str, body: bytes, max_bytes: int | None
) -> tuple[bytes, str | None]:
    if encoding == "identity" or not body:
        return body, None
    if encoding == "chunked":
        return _decode_chunked(body)
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported encoding {encoding}")
    # Servers send both zlib-wrapped and raw deflate streams.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            return _inflate(body, window_bits, max_bytes)
        except zlib.error:
            continue
    raise ValueError(f"broken {encoding} body")


def _inflate(
    body: bytes, window_bits: int, max_bytes: int | None
) -> tuple[bytes, str | None]:
    """Decompress a body up to ``max_bytes``, including concatenated gzip members."""
    output = bytearray()
    while True:
        decompressor = zlib.decompressobj(window_bits)
        output += decompressor.decompress(
            body, max_bytes + 1 - len(output) if max_bytes else 0
        )
        if max_bytes and len(output) > max_bytes:
            return bytes(output[:max_bytes]), "body too large once decompressed"
        body = decompressor.unused_data
        if not body.startswith(_GZIP_MAGIC):
            return bytes(output), (
                None if decompressor.eof else "truncated compressed body"
            )


def _decode_chunked(body: bytes) -> tuple[bytes, str | None]:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so an unchunked body is returned unchanged.
    """
    chunks, end = [], 0
    while (match := _CHUNK_SIZE.match(body, min(end, len(body)))) and (
        size := int(match[1], 16)
    ):
        end = match.end() + size
        chunks.append(body[match.end() : end])
    problem = "truncated chunk" if end > len(body) else None
    return b"".join(chunks) if chunks or match else body, problem


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the charset from the BOM, then the HTTP header, then the page, else UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        content_type.encode() + b" " + body[:_PRESCAN_BYTES]
    )
    for name in [*bom_charsets, *map(bytes.decode, declared_charsets)]:
        try:
            charset = _CHARSET_SUPERSETS.get(codecs.lookup(name).name, name)
            return body.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
