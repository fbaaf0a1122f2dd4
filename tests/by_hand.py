"""Naive Python reference implementations of results SQL cannot express. No library code is used."""

import csv
import io
import math
import re
from datetime import date, datetime
from decimal import Decimal

from pandas._libs.parsers import STR_NA_VALUES

AD_COLUMNS = "date channel segment spend impressions clicks conversions revenue".split()
DATE_FORMATS = {
    "yyyy-M-d": "%Y-%m-%d",
    "M/d/yyyy": "%m/%d/%Y",
    "d/M/yyyy": "%d/%m/%Y",
    "d.M.yyyy": "%d.%m.%Y",
    "yyyy/M/d": "%Y/%m/%d",
    "yyyyMMdd": "%Y%m%d",
    "MMM d, yyyy": "%b %d, %Y",
    "d MMM yyyy": "%d %b %Y",
}


def is_missing(cell: str | None) -> bool:
    null_tokens = ("", "na", "n/a", "null", "none", "nan", "-", "--")
    return cell is None or cell.strip().lower() in null_tokens


def looks_numeric(cell: str | None) -> bool:
    cleaned = re.sub("[$,%]", "", cell or "").strip()
    try:
        float(cleaned)
    except ValueError:
        return False
    return cleaned.isascii()


def plain_number(cell: str | None) -> float | None:
    if cell is None or not cell.isascii() or "_" in cell:
        return None
    try:
        value = float(cell)
    except ValueError:
        return None
    return None if math.isnan(value) else value


def whole_number(cell: str | None) -> int | None:
    if plain_number(cell) is None:
        return None
    value = Decimal(cell)
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


def has_quote_in_bare_field(content: str) -> bool:
    """Detect a quote in an unquoted field, which RFC 4180 forbids but Python's reader accepts."""
    unquoted_segments = content.split('"')[:-1:2]
    return any(text and text[-1] not in ",\n" for text in unquoted_segments)


def parse_csv(content: str) -> tuple[list[str], list[list[str | None]]] | None:
    """Return the header and padded records (pandas NA tokens as None), or None if unparseable."""
    content = content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    if has_quote_in_bare_field(content):
        return None
    # Python's reader treats a lone CR as a line ending, so substitute a placeholder while parsing.
    buffer = io.StringIO(re.sub(r"\r(?!\n|\Z)", "\ufdd0", content), newline="")
    try:
        header, *records = [
            [cell.replace("\ufdd0", "\r") for cell in record]
            for record in csv.reader(buffer, strict=True)
            if record
        ]
    except (csv.Error, ValueError):
        return None
    if len(set(header)) < len(header) or any(
        len(record) > len(header) for record in records
    ):
        return None
    padded = [record + [""] * (len(header) - len(record)) for record in records]
    return header, [
        [None if cell in STR_NA_VALUES else cell for cell in row] for row in padded
    ]


def parse_ad_lines(content: str) -> list[tuple] | None:
    """Parse a campaign file into numbered, typed records, or return None if it is rejected."""
    header, records = parse_csv(content) or ([], [])
    if not set(AD_COLUMNS) <= set(header):
        return None

    def to_date(cell):
        try:
            parsed = date.fromisoformat(cell or "")
        except ValueError:
            return None
        return parsed if parsed.isoformat() == cell else None

    def to_float(cell):
        value = plain_number(cell)
        return value if value is not None and math.isfinite(value) else None

    def to_str(cell):
        return cell

    casts = [
        to_date,
        to_str,
        to_str,
        to_float,
        whole_number,
        whole_number,
        whole_number,
        to_float,
    ]
    indices = [header.index(name) for name in AD_COLUMNS]
    return [
        (
            row_number,
            *(cast(record[index]) for cast, index in zip(casts, indices, strict=True)),
        )
        for row_number, record in enumerate(records, start=1)
    ]


def gate_decision(content: str) -> tuple[str, int, int | None, int]:
    """Return a file's quality gate status, exit code, row count and loaded row count."""
    parsed = parse_csv(content)
    if parsed is None:
        return "ERROR", 2, None, 0
    records = parsed[1]
    row_count = len(records)
    columns = list(zip(*records, strict=True))
    max_missing = max((sum(map(is_missing, column)) for column in columns), default=0)
    duplicate_count = row_count - len(set(map(tuple, records)))
    non_blank = [
        [cell for cell in column if cell and cell.strip()] for column in columns
    ]
    has_mixed_types = any(
        4 * len(cells) <= 5 * sum(map(looks_numeric, cells)) < 5 * len(cells)
        for cells in non_blank
    )
    if 2 * max_missing >= row_count or 10 * duplicate_count >= row_count:
        return "FAIL", 3, row_count, 0
    if 20 * max_missing >= row_count or duplicate_count or has_mixed_types:
        return "REVIEW", 1, row_count, row_count
    return "PASS", 0, row_count, row_count


def profile_column(cells: list[str | None]) -> tuple[str, int, int, float | None]:
    """Return a column's narrowest type, row count, non-null count and sum of finite values."""
    non_null = [cell for cell in cells if cell is not None]
    type_checks = {
        "bigint": lambda cell: whole_number(cell) is not None
        and not set(cell) & set(".eE"),
        "double": lambda cell: plain_number(cell) is not None,
        "boolean": lambda cell: cell.lower() in ("true", "false"),
    }
    matches = (
        name
        for name, fits in type_checks.items()
        if non_null and all(map(fits, non_null))
    )
    dtype = next(matches, "string")
    numbers = map(float, non_null) if dtype in ("bigint", "double") else ()
    finite = list(filter(math.isfinite, numbers))
    return dtype, len(cells), len(non_null), math.fsum(finite) if finite else None


def infer_columns(contents: dict[int, str]) -> list[tuple]:
    """Run ``profile_column`` on every column, per parseable file and combined (keyed by None)."""
    files = {
        key: parsed for key, text in contents.items() if (parsed := parse_csv(text))
    }
    tables = {
        key: (header, [dict(zip(header, record, strict=True)) for record in records])
        for key, (header, records) in files.items()
    }
    all_columns = {column for header, _ in tables.values() for column in header}
    tables[None] = all_columns, [
        record for _, records in tables.values() for record in records
    ]
    return [
        (key, column, *profile_column([record.get(column) for record in records]))
        for key, (header, records) in tables.items()
        for column in header
    ]


def parse_date_candidates(cell: str) -> list[date | None]:
    """Parse a cell with each of ``DATE_FORMATS``, giving None where a format does not match."""

    def parse_date(text, fmt):
        # strptime alone would accept repeated spaces, non-ASCII digits and under eight bare digits.
        if not text.isascii() or " ".join(text.split()) != text or len(text) < 8:
            return None
        try:
            return datetime.strptime(text, fmt).date()
        except ValueError:
            return None

    return [parse_date(cell.strip(), fmt) for fmt in DATE_FORMATS.values()]


def infer_date_format(cells: list[str | None]) -> tuple:
    """Return a column's date format, unparsed count, status, rows loaded, and min and max date."""
    values = [
        cell for cell in cells if not is_missing(cell) and cell not in STR_NA_VALUES
    ]
    candidates = {cell: parse_date_candidates(cell) for cell in set(values)}
    dates_by_format = [
        [candidates[cell][i] for cell in values] for i in range(len(DATE_FORMATS))
    ]
    best = min(dates_by_format, key=lambda dates: dates.count(None))
    pattern = list(DATE_FORMATS)[dates_by_format.index(best)] if any(best) else None
    if None in best:
        return pattern, best.count(None), "unreadable", 0, None, None
    if any(None not in dates and dates != best for dates in dates_by_format):
        return pattern, 0, "ambiguous", 0, None, None
    return (
        pattern,
        0,
        "loaded",
        len(cells),
        min(best, default=None),
        max(best, default=None),
    )


def components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups: dict = {}
    for edge in edges:
        smaller, larger = sorted(
            (groups.setdefault(node, {node}) for node in edge), key=len
        )
        larger |= smaller
        groups.update(dict.fromkeys(smaller, larger))
    return {node: min(group) for node, group in groups.items()}
