"""DuckDB SQL equivalents of the cell-level rules, for the reference queries used in tests."""

_WHITESPACE = r"[\t-\r\x{85}\p{Z}]"
_DECIMAL = r"([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def missing(expr: str) -> str:
    """Return a SQL predicate matching nulls, blanks and missing-value placeholders."""
    tokens = "('', 'na', 'n/a', 'null', 'none', 'nan', '-', '--')"
    return f"coalesce(lower({strip_whitespace(expr)}) IN {tokens}, true)"


def filled(expr: str) -> str:
    """Return a SQL predicate matching values that are neither null nor blank."""
    return f"coalesce({strip_whitespace(expr)} <> '', false)"


def null_if_na_token(expr: str) -> str:
    """Return SQL that replaces the standard CSV reader NA tokens with null."""
    return f"""CASE WHEN {expr} NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN {expr} END"""


def numeric(expr: str) -> str:
    """Return a SQL predicate matching numbers, ignoring dollar signs, commas and percent signs."""
    cleaned = strip_whitespace(f"translate({expr}, '$,%', '')")
    number_pattern = r"(D(\.(D)?)?|\.D)(e[+-]?D)?".replace("D", "[0-9](_?[0-9])*")
    return f"coalesce(regexp_full_match({cleaned}, '(?i)[+-]?({number_pattern}|inf|infinity|nan)'), false)"


def plain(expr: str) -> str:
    """Return SQL that parses an unformatted number as DOUBLE, or yields null."""
    pattern = rf"(?i)[\t-\r ]*[+-]?({_DECIMAL}|inf|infinity)[\t-\r ]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def whole(expr: str) -> str:
    """Return SQL that parses an unformatted whole number as BIGINT, or yields null."""
    return f"CASE WHEN {plain(expr)} % 1 = 0 THEN try_cast({expr} AS BIGINT) END"
