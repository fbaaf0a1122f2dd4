"""What the exports and reloads return, stated in DuckDB SQL. Tests compare the two."""

from liftgauge.functions.sql import null_if_na_token

CSV_SCAN_TEXT = f"""
SELECT line_no, {null_if_na_token("COLUMNS(* EXCLUDE (line_no))")} FROM customer_export
"""

CSV_SINK = "SELECT * FROM subscribers"

TABLE_OVERWRITE = "SELECT * FROM engagement"
