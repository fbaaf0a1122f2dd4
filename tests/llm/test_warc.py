"""Tests for WARC records against a reference parser, using synthetic pages and corrupt input."""

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import col

from liftgauge.errors import InputError
from liftgauge.llm.html_text import parse_html
from liftgauge.llm.http_payload import parse_payload
from liftgauge.llm.warc import derive_records
from liftgauge.llm.warc_records import digest, read_records, record_id, write_records
from liftgauge.sources.tables import read_table, create_small_df
from tests.helpers import data_dir, rows

PAGE = """<!DOCTYPE html><html lang="fr"><head><title>Café &amp; co</title>
<meta name=robots content='all'>
<style>p{}</style><script>var t="</p>";</script></head><body><!-- <p>ad</p> -->
<p>One <b>bold</b>ly,
 1 < 2<br><A HREF="/x?a=1&amp;b=2" title="a>b">two</a><img src=i.png>"""
TEXT = "Café & co\nOne boldly, 1 < 2\ntwo"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(
    number,
    body,
    http_headers="Content-Type: text/html",
    kind="response",
    **warc_headers,
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "warc-target-uri": f"http://example.com/é/{number}",
        "WARC-Payload-Digest": sha1(body),
        "WARC-Block-Digest": sha1(block),
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in warc_headers.items()}
    lines = "".join(f"{name}: {value}\r\n" for name, value in warc_headers.items())
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block


def table(spark, records):
    return create_small_df(
        spark,
        [(raw_record, "mine") for raw_record in records],
        "record binary, fields string",
    )


def parse(raw_record):
    header, _, block = raw_record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1"
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    return fields, block


def test_digests_and_record_ids_match_sha1_and_uuid5(spark):
    name_col = col("id").cast("string")
    assert rows(spark.range(200).select(digest(name_col), record_id(name_col))) == [
        (sha1(name.encode()), f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>")
        for name in map(str, range(200))
    ]


def test_derived_records_reference_response_and_preserve_headers_and_digests(spark):
    http_headers = (
        "Content-Type: text/html\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2;\r\n\tpath=/"
    )
    source = record(1, PAGE.encode(), http_headers, WARC_IP_Address="192.0.2.1")
    derived = {
        row.warc_type: parse(row.record)
        for row in derive_records(table(spark, [source])).collect()
    }
    (metadata, summary), (conversion, text) = derived["metadata"], derived["conversion"]
    assert text.decode() == TEXT
    for headers, sibling_headers in ((metadata, conversion), (conversion, metadata)):
        assert headers["WARC-Refers-To"] == "<urn:test:1>"
        assert headers["WARC-Target-URI"] == "http://example.com/é/1"
        assert headers["WARC-Refers-To-Date"] == "2025-01-02T03:04:05Z"
        assert headers["WARC-Refers-To-Payload-Digest"] == sha1(PAGE.encode())
        assert (
            headers["WARC-Concurrent-To"]
            == sibling_headers["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )

    summary = json.loads(summary)
    source_header, _, block = source.partition(b"\r\n\r\n")
    header_lines = [
        "{name}: {value}".format(**field) for field in summary["warc_headers"]
    ]
    assert header_lines == source_header.decode().split("\r\n")[1:]
    assert [field["value"] for field in summary["http_headers"]] == [
        "text/html",
        "a=1",
        "b=2; path=/",
    ]
    assert (summary["block_digest"], summary["http_status"]) == (
        sha1(block),
        "HTTP/1.1 200 OK",
    )
    assert (summary["title"], summary["language"]) == ("Café & co", "fr")
    assert summary["metas"] == [{"name": "robots", "content": "all"}]
    assert [link["url"] for link in summary["links"]] == ["/x?a=1&b=2", "i.png"]
    assert "problem" not in summary


@pytest.mark.parametrize(
    ("body", "content_type", "encodings"),
    [
        (PAGE.encode("latin-1"), "text/html; charset=ISO-8859-1", ""),
        (
            f"<meta charset='cp1252'>{PAGE}".encode("cp1252"),
            "text/html; charset=nonsense",
            "",
        ),
        (PAGE.encode("utf-16"), "", "identity"),
        (zlib.compress(PAGE.encode())[2:-4], "TEXT/HTML", "deflate"),
        (PAGE.encode(), "text/html", "chunked"),
        (
            b"".join(b"1\r\n%c\r\n" % byte for byte in gzip.compress(PAGE.encode())),
            "text/html",
            "gzip,chunked",
        ),
    ],
    ids=[
        "header charset",
        "page charset",
        "mark",
        "bare deflate",
        "joined already",
        "chunked gzip",
    ],
)
def test_decodes_payload_charsets_and_http_encodings(body, content_type, encodings):
    assert parse_payload(body, content_type, encodings).text == TEXT


@pytest.mark.parametrize("unit", ["<", "<a ", '<a b="', "<!--", "<script>", "<!"])
def test_parses_long_malformed_markup_in_linear_time(unit):
    assert parse_html("start " + unit * 100_000).text.startswith("start")


@pytest.mark.parametrize(
    "between",
    ["<style-guide></style-guide>", "<svg><title/></svg>", '<script src="a.js"/>'],
)
def test_preserves_text_after_custom_and_self_closing_elements(between):
    assert (
        parse_html(f"<p>one</p>{between}<p>two</p><p>three</p>").text
        == "one\ntwo\nthree"
    )


def test_sample_page_text_matches_stdlib_parser(spark):
    class TextExtractor(HTMLParser):
        text = ""

        def handle_data(self, data):
            self.text += "" if self.cdata_elem in ("script", "style") else data

    for (markup,) in read_table(spark, data_dir(), "pages").select("html").collect():
        extractor = TextExtractor()
        extractor.feed(markup)
        extractor.close()
        assert "".join(parse_html(markup).text.split()) == "".join(
            extractor.text.split()
        )


def test_handles_mislabelled_cp1252_multi_member_gzip_and_truncated_chunks():
    assert (
        parse_payload(b"\x93a\x94", "text/plain; charset=iso-8859-1", "").text == "“a”"
    )
    page = parse_payload(
        gzip.compress(b"one ") + gzip.compress(b"two"), "text/plain", "gzip"
    )
    assert (page.text, page.problem) == ("one two", None)
    assert (
        parse_payload(b"ff\r\nab", "text/plain", "chunked").problem == "truncated chunk"
    )


def test_truncated_or_oversized_body_returns_prefix_and_reports_problem(spark):
    text = " ".join(map(str, range(5_000))).encode()
    compressed = gzip.compress(text)
    http_headers = "Content-Type: text/plain\r\nContent-Encoding: gzip"

    def convert_body(body, **options):
        derived_df = derive_records(
            table(spark, [record(0, body, http_headers)]), **options
        )
        row = derived_df.filter("warc_type = 'conversion'").first()
        assert text.startswith(parse(row.record)[1])
        return len(parse(row.record)[1]), row.problem

    assert (
        convert_body(compressed[: len(compressed) // 2])[1]
        == "truncated compressed body"
    )
    assert convert_body(compressed, max_body_bytes=100) == (
        100,
        "body too large once decompressed",
    )
    assert convert_body(compressed, max_body_bytes=None) == (len(text), None)


def test_flags_corrupt_responses_and_skips_non_response_records(spark):
    records = [
        record(0, b"\x89PNG\r\n\r\n\xff\x00", "Content-Type: image/png"),
        record(1, b"<p>cut short")[:-6],
        record(2, b"<p>x", WARC_Payload_Digest=sha1(b"other")),
        record(3, b"\xffnot gzip", "Content-Encoding: gzip"),
        record(4, b""),
        record(5, b"<p>word " * 200_000) + b"\r\n\r\n",
        record(6, b"<p>x", kind="request"),
        *(None, b"", b"\xff\xfe", b"WARC/1.0"),
    ]
    derived = derive_records(table(spark, records * 2)).collect()
    assert len(derived) == 2 * len({row.record for row in derived})
    assert {(row.refers_to[-2], row.warc_type[0], row.problem) for row in derived} == {
        ("0", "m", None),
        *(("1", kind, "truncated block") for kind in "mc"),
        *(("2", kind, "wrong payload digest") for kind in "mc"),
        ("3", "m", "broken gzip body"),
        *((number, kind, None) for number in "45" for kind in "mc"),
    }
    assert max(parse(row.record)[1].count(b"word") for row in derived) == 200_000
    assert derive_records(table(spark, [])).collect() == []


def test_archive_round_trip_preserves_bytes(spark, tmp_path):
    bodies = [
        b"",
        b"\r\n",
        b"\r\n\r",
        b"\r\n" * 5,
        bytes(range(256)),
        record(9, b"x") + b"\r\n\r\n",
    ]
    records = [record(number, body) for number, body in enumerate(bodies * 2)]
    write_records(table(spark, records).repartition(2), str(tmp_path / "own"))
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(raw_record + b"\r\n\r\n") for raw_record in records)
    )
    for path in ("own", "crawl.warc.gz"):
        actual = read_records(spark, str(tmp_path / path)).collect()
        assert sorted(row.record for row in actual) == sorted(records)


def test_uncompressed_archive_raises_input_error(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(record(1, b"x"))
    with pytest.raises(InputError, match="crawl.warc"):
        read_records(spark, str(tmp_path))


def test_preserves_text_around_overlong_character_references():
    page = parse_html(f"<p>a &#{'9' * 5000}; &#{'0' * 5000}98; &#99;</p>")
    assert page.text == "a \N{REPLACEMENT CHARACTER} b c"
