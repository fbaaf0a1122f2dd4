"""Independent DuckDB SQL reference implementations that tests compare with the channel queries."""

PERIOD_TAG = """
SELECT nullif(video_title, '') AS video_title, day AS publish_date, impressions,
       CASE WHEN NOT isnan(ctr_percent) THEN ctr_percent END AS ctr_percent, views,
       CASE WHEN NOT isnan(avg_percent_viewed) THEN avg_percent_viewed END AS avg_percent_viewed,
       subscribers_gained,
       CASE WHEN day >= DATE '2025-10-01' THEN 'After' ELSE 'Before' END AS period
FROM (SELECT *, publish_date AS date_text,
             try_cast(regexp_extract(publish_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day
      FROM video_export)
WHERE day IS NOT NULL OR coalesce(date_text, '') = ''
"""

_RATE = "sum(impressions * ctr_percent) / nullif(sum(impressions), 0)"

_TABLES = f"""
WITH videos AS ({PERIOD_TAG}),
periods AS (
    SELECT period, count(*) AS video_count, {_RATE} AS rate, avg(ctr_percent) AS mean_ctr,
           avg(avg_percent_viewed) AS mean_viewed, avg(views) AS mean_views,
           avg(subscribers_gained) AS mean_gained
    FROM videos GROUP BY period),
baseline AS (SELECT * FROM periods WHERE period = 'Before'),
months AS (SELECT strftime(publish_date, '%Y-%m') AS month, {_RATE} AS rate FROM videos GROUP BY 1)
"""


def _rounded(expr: str, places: int) -> str:
    return f"round(({expr})::DECIMAL(30, 10), {places})::DOUBLE"


def _index(mean_column: str) -> str:
    return _rounded(
        f"100 * {mean_column} / (SELECT nullif({mean_column}, 0) FROM baseline)", 0
    )


_LIFT = _rounded("100 * rate / (SELECT nullif(rate, 0) FROM baseline) - 100", 1)

WEIGHTED_CTR_BY_PERIOD = f"""{_TABLES}
SELECT period, {_rounded("rate", 2)} AS weighted_ctr_percent FROM periods
"""

SIMPLE_VS_WEIGHTED_CTR = f"""{_TABLES}
SELECT period, {_rounded("mean_ctr", 2)} AS simple_avg_ctr_percent,
       {_rounded("rate", 2)} AS weighted_ctr_percent, video_count
FROM periods
"""

LIFT_SUMMARY = f"""{_TABLES}
SELECT (SELECT {_rounded("rate", 2)} FROM baseline) AS before_weighted_ctr,
       (SELECT {_rounded("rate", 2)} FROM periods WHERE period = 'After') AS after_weighted_ctr,
       (SELECT {_LIFT} FROM periods WHERE period = 'After') AS lift_percent
"""

CTR_PERCENT_CHANGE = f"SELECT lift_percent AS ctr_percent_change FROM ({LIFT_SUMMARY})"

WEIGHTED_CTR_BY_MONTH = f"""{_TABLES}
SELECT month, {_rounded("rate", 2)} AS weighted_ctr_percent FROM months
"""

MONTHS_ABOVE_OVERALL_CTR = (
    f"{WEIGHTED_CTR_BY_MONTH} WHERE rate > (SELECT {_RATE} FROM videos)"
)

LIFT_YEAR_OVER_YEAR = f"""{_TABLES},
sides AS (
    SELECT period, date_trunc('month', publish_date) AS start, {_RATE} AS rate
    FROM videos GROUP BY ALL HAVING rate IS NOT NULL)
SELECT strftime(late.start, '%Y-%m') AS month, {_rounded("early.rate", 2)} AS year_earlier_ctr,
       {_rounded("late.rate", 2)} AS weighted_ctr_percent,
       {_rounded("100 * late.rate / nullif(early.rate, 0) - 100", 1)} AS lift_percent
FROM sides early JOIN sides late ON late.start = early.start + INTERVAL 1 YEAR
WHERE early.period = 'Before' AND late.period = 'After'
"""

RETENTION_BY_PERIOD = f"""{_TABLES}
SELECT period, {_rounded("mean_viewed", 1)} AS avg_percent_viewed FROM periods
"""

RETENTION_VS_CTR = f"""{_TABLES}
SELECT period, {_rounded("mean_ctr", 2)} AS avg_ctr_percent,
       {_rounded("mean_viewed", 1)} AS avg_percent_viewed
FROM periods
"""

VIEWS_INDEX_BY_PERIOD = f"""{_TABLES}
SELECT period, {_index("mean_views")} AS views_index_before_100 FROM periods
"""

SUBSCRIBERS_INDEX_BY_PERIOD = f"""{_TABLES}
SELECT period, {_index("mean_gained")} AS subscribers_index_before_100 FROM periods
"""

TOP_VIDEOS_BY_CTR = f"""
SELECT video_title, period, ctr_percent FROM ({PERIOD_TAG})
ORDER BY ctr_percent DESC NULLS LAST, video_title NULLS LAST, period LIMIT 5
"""

HEADLINE = f"""{_TABLES}
SELECT period, video_count, {_rounded("rate", 2)} AS weighted_ctr_percent,
       {_index("mean_views")} AS views_index_before_100, {_LIFT} AS lift_percent
FROM periods
"""

LIFT_WITHOUT_OUTLIERS = f"""
WITH videos AS ({PERIOD_TAG}),
scoped AS (
    SELECT 'all' AS scope, * FROM videos
    UNION ALL
    SELECT 'without_outliers', * FROM videos
    WHERE impressions IS NULL
       OR impressions <= (SELECT quantile_disc(impressions, 0.99) FROM videos)),
periods AS (SELECT scope, period, count(*) AS videos, {_RATE} AS rate FROM scoped GROUP BY ALL)
SELECT scope, coalesce(sum(videos), 0)::BIGINT AS video_count,
       max(rate) FILTER (period = 'Before') AS before_weighted_ctr,
       max(rate) FILTER (period = 'After') AS after_weighted_ctr,
       100 * (after_weighted_ctr - before_weighted_ctr) / nullif(before_weighted_ctr, 0)
           AS lift_percent
FROM (VALUES ('all'), ('without_outliers')) scopes(scope) LEFT JOIN periods USING (scope)
GROUP BY scope
"""
