"""What the campaign queries return, stated independently in DuckDB SQL. Tests compare the two."""


def _sum_money(name: str) -> str:
    return f"coalesce(sum(try_cast({name} AS DECIMAL(24, 6))), 0)::DOUBLE AS {name}"


def _summary_subquery(*labels: str) -> str:
    return f"""(
    SELECT *, revenue / nullif(spend, 0) AS roas, clicks / nullif(impressions, 0) AS ctr,
           conversions / nullif(clicks, 0) AS conversion_rate,
           spend / nullif(conversions, 0) AS cpa,
           revenue / nullif(conversions, 0) AS revenue_per_conversion
    FROM (SELECT {", ".join([*labels, _sum_money("spend"), _sum_money("revenue")])},
                 coalesce(sum(impressions), 0)::BIGINT AS impressions,
                 coalesce(sum(clicks), 0)::BIGINT AS clicks,
                 coalesce(sum(conversions), 0)::BIGINT AS conversions
          FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM campaign_rows)
          WHERE {" AND ".join(["true", *(f"{label} IS NOT NULL" for label in labels)])}
          GROUP BY ALL))"""


def _safe_divide(numerator: str, divisor: str) -> str:
    quotient = f"{numerator} / nullif({divisor}, 0)"
    return f"CASE WHEN isfinite({quotient}) THEN {quotient} END"


_ROAS_BAND = "CASE WHEN roas >= 1 THEN 'profitable' WHEN roas < 1 THEN 'underwater' END AS roas_band"

CHANNEL_SUMMARY = f"""
SELECT channel, spend, impressions, clicks, conversions, revenue, roas, cpa, conversion_rate
FROM {_summary_subquery("channel")}
"""

CHANNEL_MIX = f"""
SELECT channel, spend / nullif(sum(spend) OVER (), 0) AS spend_share,
       impressions / nullif(sum(impressions) OVER (), 0) AS impressions_share,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share, revenue - spend AS profit
FROM {_summary_subquery("channel")}
"""

SEGMENT_SUMMARY = f"""
SELECT segment, clicks, conversions, revenue, spend, conversion_rate, revenue_per_conversion, roas
FROM {_summary_subquery("segment")}
"""

MONTHLY_TREND = f"""
SELECT month, spend, revenue, clicks, conversions, roas,
       revenue / nullif(lag(revenue) OVER (ORDER BY month), 0) - 1 AS mom_revenue_change
FROM {_summary_subquery("month")}
"""

CHANNEL_SEGMENT_TREND = f"""
SELECT channel, segment, month, spend, revenue, roas,
       (revenue - spend) / nullif(conversions, 0) AS net_per_conversion,
       revenue / nullif(lag(revenue) OVER (PARTITION BY channel, segment ORDER BY month), 0) - 1
           AS mom_revenue_change
FROM {_summary_subquery("channel", "segment", "month")}
"""

DAILY_ROAS = f"""
SELECT date, channel, spend, revenue, roas, {_ROAS_BAND} FROM {_summary_subquery("date", "channel")}
"""

TOP_BOTTOM_PERFORMERS = f"""
WITH ranked AS (
    SELECT *, count(*) OVER () AS pairs,
           row_number() OVER (ORDER BY roas DESC NULLS LAST, revenue DESC, channel, segment) AS rank
    FROM {_summary_subquery("channel", "segment")})
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY rank))::INT AS place, channel, segment,
       spend, clicks, conversions, revenue, roas
FROM (SELECT 'top' AS side, * FROM ranked WHERE rank <= 5
      UNION ALL
      SELECT 'bottom', * FROM ranked WHERE rank > pairs - 5)
"""

CAMPAIGN_KPIS = f"""
SELECT spend AS total_spend, revenue AS total_revenue, impressions AS total_impressions,
       clicks AS total_clicks, conversions AS total_conversions, roas AS overall_roas,
       ctr AS overall_ctr, conversion_rate, cpa, revenue_per_conversion,
       (SELECT channel FROM {_summary_subquery("channel")} WHERE roas IS NOT NULL
        ORDER BY roas DESC, channel LIMIT 1) AS best_channel_by_roas,
       (SELECT channel FROM {_summary_subquery("channel")} WHERE roas IS NOT NULL
        ORDER BY roas, channel LIMIT 1) AS worst_channel_by_roas,
       (SELECT segment FROM {_summary_subquery("segment")} WHERE conversion_rate IS NOT NULL
        ORDER BY conversion_rate DESC, segment LIMIT 1) AS best_segment_by_conversion
FROM {_summary_subquery()}
"""

LINE_RATIOS = f"""
SELECT * REPLACE (nullif(spend, 'NaN'::DOUBLE) AS spend, nullif(revenue, 'NaN'::DOUBLE) AS revenue),
       {_safe_divide("revenue", "spend")} AS roas, {_safe_divide("clicks", "impressions")} AS ctr,
       {_safe_divide("conversions", "clicks")} AS conversion_rate,
       {_safe_divide("spend", "conversions")} AS cpa,
       {_safe_divide("revenue", "conversions")} AS revenue_per_conversion
FROM campaign_rows
"""

ROAS_FLAG = f"SELECT date, channel, segment, spend, revenue, roas, {_ROAS_BAND} FROM ({LINE_RATIOS})"

REPORT_DIGEST = f"""
SELECT section, channel, segment, month, spend, revenue, conversions, roas, {_ROAS_BAND}
FROM (SELECT 'kpi' AS section, * FROM {_summary_subquery()}
      UNION ALL BY NAME SELECT 'channel' AS section, * FROM {_summary_subquery("channel")}
      UNION ALL BY NAME SELECT 'segment' AS section, * FROM {_summary_subquery("segment")}
      UNION ALL BY NAME SELECT 'trend' AS section, * FROM {_summary_subquery("month")}
      UNION ALL BY NAME SELECT side AS section, * FROM ({TOP_BOTTOM_PERFORMERS}))
"""

_REGRESSION_SUBQUERY = """(
    SELECT channel, segment, count(*) AS rows_used, sum(revenue) / sum(spend) AS roas,
           count(*) >= 30 AND count(DISTINCT spend) > 1 AND count(DISTINCT revenue) > 1 AS fitted,
           regr_slope(ln(revenue), ln(spend)) AS slope,
           regr_intercept(ln(revenue), ln(spend)) AS constant,
           regr_r2(ln(revenue), ln(spend)) AS explained
    FROM campaign_rows
    WHERE channel IS NOT NULL AND segment IS NOT NULL
      AND spend > 0 AND revenue > 0 AND isfinite(spend) AND isfinite(revenue)
    GROUP BY ALL)"""

SPEND_RESPONSE_MODEL = f"""
SELECT channel, segment, rows_used, if(fitted, slope, NULL) AS elasticity,
       if(fitted, constant, NULL) AS intercept, if(fitted, explained, NULL) AS r_squared
FROM {_REGRESSION_SUBQUERY}
"""

BUDGET_MOVES = f"""
SELECT channel, segment, roas, slope AS elasticity, slope * roas AS marginal_roas,
       if(marginal_roas >= 1, 'raise', 'cut') AS move
FROM {_REGRESSION_SUBQUERY} WHERE fitted
"""

_SALES_AND_TOUCHES = """known AS (
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), sales AS (
    SELECT user_id, ts AS sold, coalesce(sum(value) FILTER (isfinite(value)), 0) AS revenue
    FROM known WHERE event_type = 'purchase' GROUP BY user_id, ts
), touches AS (
    SELECT user_id, ts, event_id, event_type AS channel,
           (SELECT min(sold) FROM sales WHERE sales.user_id = known.user_id AND sold >= ts) AS sold
    FROM known WHERE event_type <> 'purchase'
)"""

MULTI_TOUCH_ATTRIBUTION = f"""
WITH {_SALES_AND_TOUCHES}, paths AS (
    SELECT user_id, sold, channel, revenue, row_number() OVER path AS place,
           count(*) OVER path AS steps, last(channel) OVER path AS closer
    FROM sales LEFT JOIN touches USING (user_id, sold)
    WINDOW path AS (PARTITION BY user_id, sold ORDER BY ts, event_id, channel
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT channel, count(DISTINCT (user_id, sold)) AS sales_touched,
       count(DISTINCT (user_id, sold)) FILTER (channel <> closer) AS assisted_sales,
       sum(if(place = 1, revenue, 0)) AS first_touch_revenue,
       sum(if(place = steps, revenue, 0)) AS last_touch_revenue,
       sum(revenue / steps) AS linear_revenue
FROM paths GROUP BY channel
"""

SALE_LAG_BY_CHANNEL = f"""
WITH {_SALES_AND_TOUCHES}, openers AS (
    FROM sales JOIN touches USING (user_id, sold)
    QUALIFY row_number() OVER (PARTITION BY user_id, sold ORDER BY ts, event_id, channel) = 1
), trials AS (
    SELECT channel, window_days, revenue, sold <= ts + to_days(window_days) AS in_time
    FROM openers, (VALUES (1), (3), (7), (14), (30)) windows(window_days)
)
SELECT channel, count(*) AS sales, window_days, count(*) FILTER (in_time) AS sales_within,
       sum(if(in_time, revenue, 0)) AS revenue_within, avg(in_time::INT) AS share_within
FROM trials GROUP BY channel, window_days
"""
