"""Derive linked metadata and plain-text records from WARC response records.

Headers, digests, JSON and output records are built with native Spark functions. Only the HTTP
payload is decoded in Python. No shuffle is required.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    lower,
    stack,
    struct,
    substr,
    to_json,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from liftgauge.llm.http_payload import MAX_BODY_BYTES, parse_payload
from liftgauge.llm.warc_records import (
    build_record,
    digest,
    field_value,
    record_id,
    split_message,
)

_PAGE_SCHEMA = (
    "text string, title string, language string, metas array<map<string, string>>, "
    "links array<struct<path: string, url: string>>, problem string"
)


def derive_records(
    records: DataFrame, max_body_bytes: int | None = MAX_BODY_BYTES
) -> DataFrame:
    """Build a ``metadata`` record for each response, plus a ``conversion`` record if it has text.

    The two records reference each other and the response's ID, target URI and date. The metadata is
    JSON containing all source WARC and HTTP headers, the declared and computed digests, and the
    page's title, meta tags and links. The conversion is the page as plain UTF-8 text.

    The output columns are ``record``, ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``source_digest`` (of the response payload) and ``problem``. ``problem`` is null for a valid
    response and otherwise describes the error: truncation, a digest mismatch or a decoding failure.
    Invalid responses still produce metadata and any extractable text. Other record types, nulls and
    non-WARC data are skipped. Duplicate responses produce identical records. Other input columns
    are ignored, and empty input produces empty output.

    To guard against decompression bombs, bodies are decompressed to at most ``max_body_bytes``, and
    larger ones are flagged in ``problem``. Pass None to disable the limit.
    """
    has_text = col("page.text").isNotNull()
    responses_df = _parse_responses(records, max_body_bytes).withColumns(
        {
            "metadata_id": record_id(concat(lit("metadata:"), "source")),
            "conversion_id": when(
                has_text, record_id(concat(lit("conversion:"), "source"))
            ),
        }
    )
    stacked_records = stack(
        lit(2),
        *(
            lit("metadata"),
            "metadata_id",
            "conversion_id",
            lit("application/json"),
            _metadata_json(),
        ),
        *(lit("conversion"), "conversion_id", "metadata_id"),
        *(lit("text/plain; charset=utf-8"), "page.text"),
    )
    derived_df = responses_df.select(
        stacked_records.alias(
            "warc_type", "record_id", "sibling_id", "content_type", "block"
        ),
        *("refers_to", "target_uri", "date", "source_digest", "problem"),
    ).where(col("record_id").isNotNull())
    header_columns = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Refers-To-Target-URI": "target_uri",
        "WARC-Refers-To-Date": "date",
        "WARC-Refers-To-Payload-Digest": "source_digest",
        "WARC-Concurrent-To": "sibling_id",
        "Content-Type": "content_type",
    }
    header = {name: col(column) for name, column in header_columns.items()}
    record = build_record(header, col("block").cast("binary"))
    return derived_df.select(
        *(
            "warc_type",
            "record_id",
            "refers_to",
            "target_uri",
            "source_digest",
            "problem",
        ),
        record.alias("record"),
    )


def _parse_responses(records: DataFrame, max_body_bytes: int | None) -> DataFrame:
    """Parse and validate the response records."""
    # Explode a single-element array so Spark parses once instead of once per reference.
    parsed_df = records.select(
        inline(array(split_message(col("record").cast("binary"))))
    )
    declared_length = field_value("fields", "Content-Length").try_cast("int")
    block = coalesce(substr("body", lit(1), declared_length), "body", lit(b""))
    responses_df = (
        parsed_df.where(col("first_line").startswith("WARC/"))
        .where(lower(field_value("fields", "WARC-Type")) == "response")
        .select("fields", block.alias("block"))
        .withColumn("http", explode(array(split_message(col("block")))))
    )
    payload = coalesce("http.body", lit(b""))
    encodings = (
        field_value("http.fields", f"{kind}-Encoding")
        for kind in ("Content", "Transfer")
    )
    content_type = coalesce(field_value("http.fields", "Content-Type"), lit(""))
    enriched_df = responses_df.withColumns(
        {
            "refers_to": field_value("fields", "WARC-Record-ID"),
            "target_uri": field_value("fields", "WARC-Target-URI"),
            "date": field_value("fields", "WARC-Date"),
            "block_digest": digest(col("block")),
            "source_digest": digest(payload),
            "page": _parse_page(
                payload, content_type, concat_ws(",", *encodings), max_body_bytes
            ),
        }
    )
    problem = (
        when(length("block") < declared_length, "truncated block")
        .when(
            _has_digest_mismatch("WARC-Block-Digest", "block_digest"),
            "wrong block digest",
        )
        .when(
            _has_digest_mismatch("WARC-Payload-Digest", "source_digest"),
            "wrong payload digest",
        )
        .when(~col("http.first_line").startswith("HTTP/"), "not an HTTP response")
        .otherwise(col("page.problem"))
    )
    source_key = concat_ws(" ", "refers_to", "target_uri", "date", "block_digest")
    return enriched_df.withColumns({"problem": problem, "source": source_key})


def _has_digest_mismatch(header_name: str, digest_col: str) -> Column:
    """Check whether the declared and computed digests differ. Only Base32 SHA-1 is checked."""
    declared = upper(field_value("fields", header_name))
    return declared.rlike("^SHA1:[A-Z2-7]{32}$") & (declared != upper(digest_col))


def _metadata_json() -> Column:
    page_cols = (
        col("page")[name].alias(name)
        for name in ("title", "language", "metas", "links")
    )
    return to_json(
        struct(
            col("fields").alias("warc_headers"),
            col("http.first_line").alias("http_status"),
            col("http.fields").alias("http_headers"),
            "block_digest",
            col("source_digest").alias("payload_digest"),
            length("http.body").alias("payload_length"),
            *page_cols,
            "problem",
        )
    )


def _parse_page(
    body: Column, content_type: Column, encodings: Column, max_bytes: int | None
) -> Column:
    schema = StructType.fromDDL(_PAGE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_row(body: pa.Scalar, content_type: str, encodings: str) -> dict:
        try:
            page = parse_payload(body.as_py(), content_type, encodings, max_bytes)
        except ValueError as error:
            return {"problem": str(error)}
        return vars(page) if page else {}

    def parse_batch(
        bodies: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        pages = map(parse_row, bodies, content_types.to_pylist(), encodings.to_pylist())
        return pa.array(list(pages), arrow_type)

    return arrow_udf(parse_batch, schema).asNondeterministic()(
        body, content_type, encodings
    )
