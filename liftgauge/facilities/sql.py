"""Independent DuckDB SQL reference queries that tests compare with the facility queries."""

from liftgauge.functions.sql import strip_whitespace, whole

SELECT_RENAME = """
SELECT line_no, nullif(nullif(COLUMNS(* EXCLUDE (line_no)), ''), 'Not Available')
FROM (SELECT line_no, facility_id, facility_name, address, city_town AS city, state, zip_code,
             county_parish AS county, telephone_number AS telephone, hospital_type,
             hospital_ownership, emergency_services,
             meets_criteria_for_birthing_friendly_designation AS birthing_friendly,
             hospital_overall_rating AS overall_rating,
             mort_group_measure_count AS mortality_measure_count,
             safety_group_measure_count AS safety_measure_count,
             readm_group_measure_count AS readmission_measure_count,
             pt_exp_group_measure_count AS patient_exp_measure_count,
             te_group_measure_count AS timely_effective_measure_count
      FROM facility_file)
"""

_MEASURE_GROUPS = (
    "mortality",
    "safety",
    "readmission",
    "patient_exp",
    "timely_effective",
)
_MEASURE_COUNT_COLUMNS = tuple(f"{group}_measure_count" for group in _MEASURE_GROUPS)
_INTEGER_COLUMNS = ("overall_rating", *_MEASURE_COUNT_COLUMNS)
_TEXT_COLUMNS = f"COLUMNS(* EXCLUDE (line_no, {', '.join(_INTEGER_COLUMNS)}))"

TRIM_TEXT = f"SELECT line_no, {strip_whitespace(_TEXT_COLUMNS)} FROM ({SELECT_RENAME})"

COERCE_INTEGER = f"""
SELECT line_no, {", ".join(f"{whole(strip_whitespace(name))} AS {name}" for name in _INTEGER_COLUMNS)}
FROM ({SELECT_RENAME})
"""

MEMBERSHIP_FLAG = f"""
SELECT line_no, overall_rating, (overall_rating IN (4, 5)) IS TRUE AS is_top_rated
FROM ({COERCE_INTEGER})
"""

DROP_NULL_KEYS = f"SELECT * FROM ({TRIM_TEXT}) WHERE facility_id IS NOT NULL"

DEDUPE_KEEP_FIRST = f"""
{DROP_NULL_KEYS} QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY line_no) = 1
"""

FACILITY_CLEAN = f"""
SELECT firsts.* EXCLUDE (line_no), overall_rating,
       (overall_rating IN (4, 5)) IS TRUE AS is_top_rated, {", ".join(_MEASURE_COUNT_COLUMNS)}
FROM ({DEDUPE_KEEP_FIRST}) firsts JOIN ({COERCE_INTEGER}) USING (line_no)
"""

VERTICAL_SPLIT = FACILITY_CLEAN

_FROM_FACILITIES = f"FROM ({FACILITY_CLEAN})"
_FACILITY_COUNT_EXPR = "count(*) AS facility_count"
_RATED_COUNT_EXPR = "count(overall_rating) AS rated_count"
_AVG_RATING_EXPR = "avg(overall_rating) AS avg_rating"
_TOP_RATED_SHARE_EXPR = "avg((overall_rating >= 4)::INT) AS top_rated_share"
_SCORECARD_EXPRS = f"{_FACILITY_COUNT_EXPR}, {_RATED_COUNT_EXPR}, {_AVG_RATING_EXPR}, {_TOP_RATED_SHARE_EXPR}, avg(safety_measure_count) AS avg_safety_measures"

FACILITY_DASHBOARD = f"""
SELECT ['state_type', 'state', 'type', 'all'][grouping(state, hospital_type) + 1] AS slice_by,
       state, hospital_type, {_SCORECARD_EXPRS}
{_FROM_FACILITIES} GROUP BY CUBE (state, hospital_type)
"""

SLICED_SCORECARD = f"""
SELECT {_SCORECARD_EXPRS} {_FROM_FACILITIES}
WHERE state IN ('QA', 'XA', 'ZB', 'NA') AND hospital_type IN ('General Acute', 'Rural Access')
"""

FACILITY_COUNT = f"SELECT state, emergency_services, {_FACILITY_COUNT_EXPR} {_FROM_FACILITIES} GROUP BY ALL"

RATED_COUNT = f"SELECT hospital_type, {_FACILITY_COUNT_EXPR}, {_RATED_COUNT_EXPR} {_FROM_FACILITIES} GROUP BY ALL"

AVG_RATING = f"SELECT hospital_type, {_RATED_COUNT_EXPR}, {_AVG_RATING_EXPR} {_FROM_FACILITIES} GROUP BY ALL"

TOP_RATED_SHARE = f"SELECT hospital_ownership, {_RATED_COUNT_EXPR}, {_TOP_RATED_SHARE_EXPR} {_FROM_FACILITIES} GROUP BY ALL"

AVG_MEASURE_COUNTS = f"""
SELECT hospital_type, {_FACILITY_COUNT_EXPR},
       {", ".join(f"avg({group}_measure_count) AS avg_{group}" for group in _MEASURE_GROUPS)}
{_FROM_FACILITIES} GROUP BY ALL
"""

RATING_BY_STATE = f"SELECT state, {_RATED_COUNT_EXPR}, {_AVG_RATING_EXPR} {_FROM_FACILITIES} GROUP BY ALL"

COUNT_BY_OWNERSHIP = (
    f"SELECT hospital_ownership, {_FACILITY_COUNT_EXPR} {_FROM_FACILITIES} GROUP BY ALL"
)

RATING_COVERAGE = f"""
SELECT {_FACILITY_COUNT_EXPR}, {_RATED_COUNT_EXPR}, avg((overall_rating IS NOT NULL)::INT) AS rated_share,
       avg((overall_rating IS NULL)::INT) AS unrated_share
{_FROM_FACILITIES}
"""

RATING_DISTRIBUTION = f"""
SELECT overall_rating AS rating, {_FACILITY_COUNT_EXPR}, count(*) / sum(count(*)) OVER () AS share_of_all,
       nullif(count(overall_rating), 0) / sum(count(overall_rating)) OVER () AS share_of_rated
{_FROM_FACILITIES} GROUP BY 1
"""

CATEGORY_MIX = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS category, {_FACILITY_COUNT_EXPR},
               count(*) / sum(count(*)) OVER () AS facility_share
        {_FROM_FACILITIES} GROUP BY 2"""
    for name in ("hospital_ownership", "hospital_type", "emergency_services")
)
