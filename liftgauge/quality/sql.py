"""Independent DuckDB SQL implementations of the quality queries, used as references in tests."""

from collections.abc import Iterable

from liftgauge.functions.sql import (
    filled,
    missing,
    numeric,
    plain,
    strip_whitespace,
    null_if_na_token,
)

_EXPORTS = {
    "customer_export": ("customer_id", "name", "email", "phone", "city", "signup_date"),
    "order_export": ("order_id", "customer_id", "price", "quantity", "discount_pct"),
}
_RANGES = {
    "price": "0.01 AND 10000",
    "quantity": "1 AND 100",
    "discount_pct": "0 AND 100",
}


def _union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def _unpivot_sql(table: str, source: str) -> str:
    return _union(
        f"SELECT '{table}' AS table_name, line_no, '{name}' AS column_name, {name} AS cell "
        f"FROM {source}"
        for name in _EXPORTS[table]
    )


def _copies(source: str, columns: str) -> str:
    distinct_count_sql = (
        f"SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {source})"
    )
    return f"((SELECT count(*) FROM {source}) - ({distinct_count_sql}))"


def _duplicate_keys_sql(source: str, key: str) -> str:
    return f"""SELECT {key} AS key_value, count(*) AS occurrences FROM {source}
               WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


_CELLS = _union(_unpivot_sql(table, table) for table in _EXPORTS)
_OUT_OF_RANGE = " OR ".join(
    f"(column_name = '{name}' AND {plain('cell')} NOT BETWEEN {bounds})"
    for name, bounds in _RANGES.items()
)


def _overview(table: str, key: str) -> str:
    columns = _EXPORTS[table]
    duplicate_key_count_sql = (
        f"count(*) FROM ({_duplicate_keys_sql(table, key)})"
        if key in columns
        else "NULL::BIGINT"
    )
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, (SELECT count(*) FROM {table}) AS row_count,
       {len(columns)} AS column_count, {_copies(table, ", ".join(columns))} AS duplicate_rows,
       CASE WHEN repeats IS NULL THEN 'not_found' WHEN repeats = 0 THEN 'unique' ELSE 'repeated' END
           AS key_state,
       repeats AS repeated_key_values
FROM (SELECT {duplicate_key_count_sql}) counted(repeats)
"""


AUDIT_OVERVIEW = _union(
    _overview(table, key) for table in _EXPORTS for key in ("customer_id", "order_id")
)

NULL_RATES = _union(f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
               count(*) FILTER ({missing(name)}) AS missing_count,
               missing_count / greatest(count(*), 1) AS null_rate,
               round_even(1000 * missing_count / greatest(count(*), 1), 0) / 10 AS pct_missing,
               CASE WHEN null_rate >= 0.5 THEN 'serious' WHEN null_rate >= 0.05 THEN 'review'
                    ELSE 'ok' END AS flag
        FROM {table}""" for table, columns in _EXPORTS.items() for name in columns)

NULL_SEVERITY = f"""
SELECT table_name, column_name, pct_missing, flag FROM ({NULL_RATES}) WHERE flag <> 'ok'
"""

DUPLICATE_ROWS = _union(
    f"""SELECT '{table}' AS table_name, line_no,
               min(line_no) OVER (PARTITION BY {", ".join(columns)}) AS first_line_no
        FROM {table} QUALIFY line_no > first_line_no"""
    for table, columns in _EXPORTS.items()
)

DUPLICATE_KEYS = _union(
    f"SELECT '{table}' AS table_name, * FROM ({_duplicate_keys_sql(table, columns[0])})"
    for table, columns in _EXPORTS.items()
)

LOOKS_NUMERIC = f"""
SELECT line_no, {numeric("price")} AS price_numeric, {numeric("quantity")} AS quantity_numeric,
       {numeric("discount_pct")} AS discount_numeric
FROM order_export
"""

TYPE_PROBLEMS = f"""
WITH cells AS (SELECT *, {numeric("cell")} AS is_number FROM ({_CELLS}) WHERE {filled("cell")}),
shares AS (
    SELECT table_name, column_name, avg(is_number::INT) AS numeric_share,
           count(*) FILTER (NOT is_number) AS bad_count
    FROM cells GROUP BY ALL),
strays AS (
    SELECT table_name, column_name, cell, min(line_no) AS first_line
    FROM cells WHERE NOT is_number GROUP BY ALL)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY first_line))::INT
           AS example_no,
       numeric_share, bad_count, cell AS bad_example
FROM strays JOIN shares USING (table_name, column_name)
WHERE numeric_share >= 0.8 QUALIFY example_no <= 5
"""

RULES_FROM_JSON = """
WITH files AS (
    SELECT rule_set, try_cast(coalesce(rules_json, '{}') AS JSON) AS doc FROM rule_files),
members AS (
    SELECT rule_set, key AS column_name, try_cast(value ->> 'min' AS DOUBLE) AS min_value,
           try_cast(value ->> 'max' AS DOUBLE) AS max_value,
           type = 'OBJECT' AND list_has_all(
               ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
               [json_type(value, '$.min'), json_type(value, '$.max')]) AS sound
    FROM files, json_each(doc)
    QUALIFY id = max(id) OVER (PARTITION BY rule_set, key)),
graded AS (
    SELECT rule_set, coalesce(json_type(doc) = 'OBJECT', false)
           AND rule_set NOT IN (SELECT rule_set FROM members WHERE NOT sound) AS usable
    FROM files)
SELECT graded.rule_set, column_name,
       CASE WHEN NOT usable THEN 'invalid' WHEN column_name IS NULL THEN 'no_rules' ELSE 'ok' END
           AS status,
       min_value, max_value
FROM graded LEFT JOIN members ON usable AND members.rule_set = graded.rule_set
"""

RANGE_PROBLEMS = f"""
WITH rules AS (SELECT * FROM ({RULES_FROM_JSON}) WHERE status = 'ok'),
offenders AS (
    SELECT rule_set, column_name, {plain("cell")} AS number, count(*) AS hits,
           min(line_no) AS first_line, arg_min(cell, line_no) AS bad_example
    FROM ({_unpivot_sql("order_export", "order_export")}) JOIN rules USING (column_name)
    WHERE number < min_value OR number > max_value GROUP BY ALL)
SELECT rule_set, column_name,
       (row_number() OVER (PARTITION BY rule_set, column_name ORDER BY first_line))::INT
           AS example_no,
       'out_of_range' AS problem,
       (sum(hits) OVER (PARTITION BY rule_set, column_name))::BIGINT AS bad_count, bad_example
FROM offenders QUALIFY example_no <= 5
UNION ALL
SELECT rule_set, column_name, 0, 'absent_column', NULL, NULL FROM rules
WHERE column_name NOT IN {_EXPORTS["order_export"]}
"""


def _findings_sql(table: str) -> str:
    columns = _EXPORTS[table]
    cleaned_columns_sql = ", ".join(
        f"{null_if_na_token(name)} AS {name}" for name in columns
    )
    return f"""
WITH tidy AS (SELECT line_no, {cleaned_columns_sql} FROM {table}),
cells AS ({_unpivot_sql(table, "tidy")}),
counted(check_name, column_name, affected, review_from, fail_from) AS (
    SELECT 'missing', column_name, count(*), 0.05, 0.5 FROM cells WHERE {missing("cell")} GROUP BY 2
    UNION ALL
    SELECT 'duplicate_rows', NULL, {_copies("tidy", ", ".join(columns))}, 0, 0.1
    UNION ALL
    SELECT 'duplicate_key', '{columns[0]}', count(*), 0, NULL FROM ({_duplicate_keys_sql("tidy", columns[0])})
    UNION ALL
    SELECT 'stray_text', column_name, count(*) FILTER (NOT {numeric("cell")}) AS strays, 0, NULL
    FROM cells WHERE {filled("cell")} GROUP BY 2 HAVING strays <= 0.2 * count(*)
    UNION ALL
    SELECT 'out_of_range', column_name, count(*), 0, 0.1 FROM cells WHERE {_OUT_OF_RANGE}
    GROUP BY 2),
faults AS (
    SELECT check_name, column_name, affected,
           if(affected >= fail_from * (SELECT count(*) FROM tidy), 'FAIL', 'REVIEW') AS severity
    FROM counted WHERE affected > 0 AND affected >= review_from * (SELECT count(*) FROM tidy)
    UNION ALL
    SELECT 'no_rows', NULL, 0, 'FAIL' WHERE NOT EXISTS (FROM tidy))
SELECT *, min(severity) OVER () AS verdict, if(verdict = 'FAIL', 3, 1) AS exit_code FROM faults
UNION ALL
SELECT 'none', NULL, 0, 'PASS', 'PASS', 0 WHERE NOT EXISTS (FROM faults)
"""


CUSTOMER_FINDINGS = _findings_sql("customer_export")

ORDER_FINDINGS = _findings_sql("order_export")

ORDER_COLUMN_QUALITY = f"""
SELECT column_name, count(*) AS row_count, count(*) FILTER ({missing("cell")}) AS missing_count,
       count(*) FILTER ({_OUT_OF_RANGE}) AS out_of_range_count,
       CASE WHEN missing_count >= 0.5 * row_count OR out_of_range_count >= 0.1 * row_count
                THEN 'FAIL'
            WHEN missing_count >= 0.05 * row_count OR out_of_range_count > 0 THEN 'REVIEW'
            ELSE 'PASS' END AS severity
FROM ({_unpivot_sql("order_export", "order_export")}) GROUP BY 1
"""

_ANY_MISSING = " OR ".join(missing(name) for name in _EXPORTS["order_export"][:4])
_ANY_NON_NUMERIC = " OR ".join(
    f"NOT ({missing(name)} OR {numeric(name)})" for name in _RANGES
)
_ANY_OUT_OF_RANGE = " OR ".join(
    f"{plain(name)} NOT BETWEEN {bounds}" for name, bounds in _RANGES.items()
)

ORDER_QUARANTINE = f"""
SELECT line_no, reasons IS NULL AS accepted, reasons
FROM (SELECT line_no, nullif(concat_ws(',',
          CASE WHEN {_ANY_MISSING} THEN 'missing' END,
          CASE WHEN line_no > min(line_no) OVER same_row THEN 'duplicate_row' END,
          CASE WHEN line_no > min(line_no) OVER same_key AND NOT {missing("order_id")}
               THEN 'duplicate_key' END,
          CASE WHEN {_ANY_NON_NUMERIC} THEN 'stray_text' END,
          CASE WHEN {_ANY_OUT_OF_RANGE} THEN 'out_of_range' END), '') AS reasons
      FROM order_export
      WINDOW same_row AS (PARTITION BY order_id, customer_id, price, quantity, discount_pct),
             same_key AS (PARTITION BY order_id))
"""

_REQUIRED_COLUMNS = {
    "subscribers": ("subscriber_id", "email", "signup_date", "source", "status"),
    "sends": ("send_id", "campaign_id", "campaign_name", "send_date", "segment"),
    "engagement": ("engagement_id", "send_id", "subscriber_id", "opened", "clicked"),
    "customer_export": ("customer_id",),
    "order_export": ("order_id",),
}
_FOREIGN_KEYS = (
    ("engagement", "send_id", "sends"),
    ("engagement", "subscriber_id", "subscribers"),
    ("order_export", "customer_id", "customer_export"),
)
_VIOLATIONS = [
    *(
        (table, "primary_key", key, f"count({key}) - count(DISTINCT {key})")
        for table, (key, *_) in _REQUIRED_COLUMNS.items()
    ),
    *(
        (table, "not_null", name, f"count(*) - count({name})")
        for table, names in _REQUIRED_COLUMNS.items()
        for name in names
    ),
    *(
        (
            table,
            "foreign_key",
            key,
            f"count({key}) - count(*) FILTER ({key} IN {parent_keys_sql})",
        )
        for table, key, parent in _FOREIGN_KEYS
        for parent_keys_sql in [f"(SELECT {key} FROM {parent})"]
    ),
]

CONSTRAINT_CHECK = _union(
    f"""SELECT '{table}' AS table_name, '{constraint_type}' AS constraint_type, '{name}' AS column_name,
               {violations} AS violations FROM {table}"""
    for table, constraint_type, name, violations in _VIOLATIONS
)

_VIOLATION_CONDITIONS = {
    "engagement": {
        "click_without_open": "clicked = 1 AND opened = 0",
        "click_time_mismatch": "(clicked = 1) = (click_datetime IS NULL)",
    },
    "campaign_rows": {
        "negative_spend": "spend < 0",
        "negative_impressions": "impressions < 0",
        "negative_clicks": "clicks < 0",
        "negative_conversions": "conversions < 0",
        "negative_revenue": "revenue < 0",
        "unknown_channel": "(channel IN ('Email', 'Paid Search', 'Social', 'Display')) IS NOT TRUE",
        "unknown_segment": "(segment IN ('New', 'Returning', 'VIP', 'Dormant')) IS NOT TRUE",
        "date_out_of_range": "date < DATE '2025-01-01' OR date > DATE '2025-06-30'",
    },
}

INVARIANT_CHECK = _union(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS violations
        FROM {table} WHERE {condition}"""
    for table, rules in _VIOLATION_CONDITIONS.items()
    for rule, condition in rules.items()
)

_WAREHOUSE_KEYS = {
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "events": "event_id",
    "documents": "doc_id",
    "engagement": "engagement_id",
    "video_export": "video_title",
}

# When cast to text, NaN counts as missing, and a typed column is either all numeric or not at all.
_TABLE_SUMMARIES = _union(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count,
               {_copies(table, "*")} AS duplicate_rows,
               (SELECT count(*) FROM ({_duplicate_keys_sql(table, key)})) AS repeated_key_values,
               coalesce(max(null_rate), 0) AS worst_null_rate,
               (count(*) FILTER (numeric_share >= 0.8 AND numeric_share < 1))::INT
                   AS stray_text_columns
        FROM (SELECT avg({missing("cell")}::INT) AS null_rate,
                     avg({numeric("cell")}::INT) FILTER ({filled("cell")}) AS numeric_share
              FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
              UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
              GROUP BY column_name)""" for table, key in _WAREHOUSE_KEYS.items()
)

AUDIT_ANY_TABLE = f"""
SELECT *, CASE WHEN worst_null_rate >= 0.5 OR duplicate_rows >= 0.1 * row_count THEN 'FAIL'
               WHEN worst_null_rate >= 0.05
                    OR duplicate_rows + repeated_key_values + stray_text_columns > 0 THEN 'REVIEW'
               ELSE 'PASS' END AS verdict
FROM ({_TABLE_SUMMARIES})
"""


def _parse_formatted_number(column: str) -> str:
    stripped_sql = strip_whitespace(f"translate({column}, '$,%_', '')")
    return f"CASE WHEN {numeric(column)} THEN try_cast({stripped_sql} AS DOUBLE) END"


JOIN_FANOUT_AUDIT = f"""
WITH priced AS (
    SELECT if({missing("customer_id")}, NULL, customer_id) AS known_id,
           {_parse_formatted_number("price")} * {_parse_formatted_number("quantity")} AS product,
           if(isfinite(product), product, 0) AS amount,
           row_number() OVER (PARTITION BY {", ".join(_EXPORTS["order_export"])}) > 1 AS is_copy
    FROM order_export
), matched AS (
    SELECT *,
           (SELECT count(*) FROM customer_export WHERE customer_id = known_id) AS customer_matches
    FROM priced
)
SELECT customer_matches, count(DISTINCT known_id) AS customer_ids, count(*) AS order_rows,
       sum(customer_matches)::BIGINT AS joined_rows, sum(if(is_copy, 0, amount)) AS revenue,
       sum(if(is_copy, amount, 0)) AS copied_revenue,
       sum(amount * customer_matches) AS joined_revenue
FROM matched GROUP BY customer_matches
"""
