"""What the email queries return, stated independently in DuckDB SQL. Tests compare the two."""


def _percent(part: str, whole: str, places: int = 1) -> str:
    return f"round((100.0 * {part} / nullif({whole}, 0))::DECIMAL(30, 12), {places})::DOUBLE"


_SENT = "count(*) AS emails_sent"
_OPENS = "sum(opened)::BIGINT AS opens"
_CLICKS = "sum(clicked)::BIGINT AS clicks"
_OPEN_RATE = _percent("sum(opened)", "count(opened)")
_CLICK_RATE = _percent("sum(clicked)", "count(clicked)")
_FINE_CLICK_RATE = _percent("sum(clicked)", "count(*)", 2)
_CTOR = _percent("sum(clicked)", "sum(opened)")
_RATES = f"{_OPEN_RATE} AS open_rate_pct, {_CLICK_RATE} AS click_rate_pct, {_CTOR} AS ctor_pct"

_CAMPAIGN_MAIL = "engagement JOIN sends USING (send_id)"
_SOURCE_MAIL = "engagement JOIN subscribers USING (subscriber_id)"
_KNOWN_MAIL = f"{_CAMPAIGN_MAIL} JOIN subscribers USING (subscriber_id)"

_LAST_OPEN = "max(open_datetime) FILTER (opened = 1 OR clicked = 1) AS last_open"
_STAGE = """CASE WHEN last_open >= DATE '2026-03-03' THEN 'keep'
                 WHEN last_open >= DATE '2025-12-03' THEN 'win_back' ELSE 'suppress' END AS stage"""

_PEOPLE = f"""(
    SELECT *, {_STAGE}, if(stage = 'suppress', 'inactive', 'active') AS true_status
    FROM (SELECT subscriber_id, email, signup_date, source, status, {_LAST_OPEN},
                 count(engagement_id) AS emails_received,
                 coalesce(sum(opened), 0)::BIGINT AS opens,
                 coalesce(sum(clicked), 0)::BIGINT AS clicks
          FROM subscribers LEFT JOIN engagement USING (subscriber_id) GROUP BY ALL))"""

ENGAGEMENT_SUMMARY = f"""
SELECT {_SENT}, sum(opened)::BIGINT AS total_opens, sum(clicked)::BIGINT AS total_clicks, {_RATES}
FROM engagement
"""

ENGAGEMENT_BY_SEND = f"""
SELECT send_id, campaign_name, {_SENT}, {_OPENS}, {_CLICKS}, {_RATES}
FROM {_CAMPAIGN_MAIL} GROUP BY ALL
"""

ENGAGEMENT_BY_CAMPAIGN = f"""
SELECT campaign_name, send_date, {_SENT}, {_OPENS}, {_CLICKS}, {_RATES}
FROM {_CAMPAIGN_MAIL} GROUP BY ALL
"""

ENGAGEMENT_BY_SOURCE = f"""
SELECT source, count(DISTINCT subscriber_id) AS subscribers_engaged, {_SENT}, {_OPENS}, {_CLICKS},
       {_RATES}
FROM {_SOURCE_MAIL} GROUP BY ALL
"""

CTOR_BY_CAMPAIGN = f"""
SELECT campaign_name, {_OPENS}, {_CLICKS}, {_CTOR} AS ctor_pct
FROM {_CAMPAIGN_MAIL} GROUP BY ALL HAVING sum(opened) >= 30
"""

CAMPAIGNS_BELOW_AVG_OPEN_RATE = f"""
SELECT campaign_name, {_SENT}, {_OPENS}, {_OPEN_RATE} AS open_rate_pct,
       (SELECT {_OPEN_RATE} FROM engagement) AS overall_open_rate_pct
FROM {_CAMPAIGN_MAIL} GROUP BY 1 HAVING avg(opened) < (SELECT avg(opened) FROM engagement)
"""

SOURCES_ABOVE_AVG_CLICK_RATE = f"""
SELECT source, {_SENT}, {_CLICKS}, {_FINE_CLICK_RATE} AS click_rate_pct,
       (SELECT {_FINE_CLICK_RATE} FROM engagement) AS overall_click_rate_pct
FROM {_SOURCE_MAIL} GROUP BY 1 HAVING avg(clicked) > (SELECT avg(clicked) FROM engagement)
"""

RANK_CAMPAIGNS_BY_CLICK_RATE = f"""
SELECT (rank() OVER (ORDER BY click_rate_pct DESC))::INT AS click_rate_rank, *
FROM (SELECT campaign_name, {_SENT}, {_CLICKS}, {_FINE_CLICK_RATE} AS click_rate_pct
      FROM {_CAMPAIGN_MAIL} GROUP BY ALL)
"""

CAMPAIGN_CONTENT_DIAGNOSIS = f"""
SELECT campaign_name, opens, open_rate_pct, ctor_pct,
       CASE WHEN few_opens AND few_clicks THEN 'weak_both' WHEN few_opens THEN 'weak_subject'
            WHEN few_clicks THEN 'weak_content' ELSE 'strong' END AS diagnosis
FROM (SELECT campaign_name, {_OPENS}, {_RATES},
             avg(opened) < (SELECT avg(opened) FROM engagement) AS few_opens,
             sum(clicked) / sum(opened) < (SELECT sum(clicked) / sum(opened) FROM engagement)
                 AS few_clicks
      FROM {_CAMPAIGN_MAIL} GROUP BY 1)
WHERE opens >= 30
"""

SUBSCRIBER_GROWTH_BY_MONTH = """
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS new_subscribers
FROM subscribers GROUP BY ALL
"""

CUMULATIVE_SUBSCRIBERS = f"""
SELECT *, (sum(new_subscribers) OVER (ORDER BY signup_month))::BIGINT AS cumulative_subscribers
FROM ({SUBSCRIBER_GROWTH_BY_MONTH})
"""

SIGNUP_COHORT_ENGAGEMENT = f"""
SELECT signup_month, months_since_signup, new_subscribers AS cohort_size, emails_sent,
       subscribers_mailed, subscribers_opened,
       {_percent("subscribers_opened", "subscribers_mailed")} AS opened_pct
FROM (SELECT strftime(signup_date, '%Y-%m') AS signup_month,
             date_diff('month', signup_date, send_date)::INT AS months_since_signup, {_SENT},
             count(DISTINCT subscriber_id) AS subscribers_mailed,
             count(DISTINCT subscriber_id) FILTER (opened = 1) AS subscribers_opened
      FROM {_KNOWN_MAIL} WHERE send_date >= signup_date GROUP BY ALL)
JOIN ({SUBSCRIBER_GROWTH_BY_MONTH}) USING (signup_month)
"""

SUNSET_CANDIDATES_90D = f"""
SELECT subscriber_id, email, source, signup_date, status FROM {_PEOPLE} WHERE stage <> 'keep'
"""

SUNSET_BY_SOURCE_180D = f"""
SELECT source, count(*) AS sunset_candidates_180d FROM {_PEOPLE} WHERE stage = 'suppress' GROUP BY 1
"""

SUNSET_WORKFLOW = f"SELECT subscriber_id, email, last_open, stage FROM {_PEOPLE}"

SUBSCRIBER_RECENCY = f"""
SELECT *, {_STAGE}
FROM (SELECT subscriber_id, count(*) AS emails_received, {_OPENS}, {_CLICKS}, {_LAST_OPEN}
      FROM engagement GROUP BY ALL)
"""

ACTIVITY_STATUS = f"""
SELECT subscriber_id, people.status AS previous_status, true_status AS status,
       people.status <> true_status AS changed
FROM {_PEOPLE} people
"""

NEVER_OPENED_BY_SOURCE = f"""
SELECT source, count(*) AS subscribers, count(*) FILTER (emails_received = 0) AS never_mailed,
       count(*) FILTER (emails_received > 0) AS mailed_but_never_opened
FROM {_PEOPLE} WHERE opens = 0 GROUP BY ALL
"""

LIST_HEALTH_BY_SOURCE = f"""
SELECT *, {_percent("active_subscribers", "total_subscribers")} AS active_pct
FROM (SELECT source, count(*) AS total_subscribers,
             count(*) FILTER (status = 'active') AS active_subscribers,
             count(*) FILTER (status = 'inactive') AS inactive_subscribers
      FROM subscribers GROUP BY ALL)
"""

SUBSCRIBER_PROFILE = f"""
SELECT subscriber_id, source, status, emails_received, opens, clicks FROM {_PEOPLE}
ORDER BY opens, clicks, emails_received DESC, subscriber_id LIMIT 25
"""

SOURCE_QUALITY_SCORECARD = f"""
SELECT source, count(*) AS subscriber_count,
       {_percent("count(*)", "(SELECT count(*) FROM subscribers)")} AS list_share_pct,
       sum(emails_received)::BIGINT AS emails_sent,
       {_percent("sum(opens)", "sum(emails_received)")} AS open_rate_pct,
       {_percent("sum(clicks)", "sum(emails_received)")} AS click_rate_pct,
       {_percent("count(*) FILTER (stage = 'keep')", "count(*)")} AS active_90d_pct,
       count(*) FILTER (stage = 'suppress') AS cold_180d,
       count(*) FILTER (status <> true_status) AS status_mismatches
FROM {_PEOPLE} GROUP BY 1
"""

OPEN_RATE_AFTER_SUPPRESSION = f"""
WITH later AS (
    SELECT opened, clicked,
           if(signup_date < DATE '2026-03-03' AND subscriber_id NOT IN (
                  SELECT subscriber_id FROM engagement
                  WHERE (opened = 1 OR clicked = 1)
                    AND open_datetime::DATE BETWEEN DATE '2025-09-04' AND DATE '2026-03-02'),
              'suppressed', 'kept') AS fate
    FROM {_KNOWN_MAIL} WHERE send_date >= DATE '2026-03-03')
SELECT audience, count(fate) AS emails_sent, coalesce(sum(opened), 0)::BIGINT AS opens,
       coalesce(sum(clicked), 0)::BIGINT AS clicks, {_OPEN_RATE} AS open_rate_pct
FROM (VALUES ('kept'), ('suppressed'), ('all')) audiences(audience)
LEFT JOIN later ON audience IN (fate, 'all')
GROUP BY ALL
"""


def _overview(status: str) -> str:
    return f"""
SELECT (SELECT count(*) FROM subscribers) AS subscriber_count,
       (SELECT count(*) FROM {_PEOPLE} WHERE {status} = 'active') AS active_subscribers,
       (SELECT count(*) FROM {_PEOPLE} WHERE {status} = 'inactive') AS inactive_subscribers,
       (SELECT count(*) FROM sends) AS send_count, emails_sent,
       coalesce(total_opens, 0) AS opens, coalesce(total_clicks, 0) AS clicks,
       coalesce(open_rate_pct, 0) AS open_rate_pct, coalesce(click_rate_pct, 0) AS click_rate_pct,
       coalesce(ctor_pct, 0) AS ctor_pct
FROM ({ENGAGEMENT_SUMMARY})
"""


LIST_OVERVIEW = _overview("status")

EMAIL_DATABASE_LOAD = _overview("true_status")

EMAIL_REPORT_RUN = f"""
SELECT emails_sent, open_rate_pct, click_rate_pct, ctor_pct,
       (SELECT count(*) FROM ({CAMPAIGNS_BELOW_AVG_OPEN_RATE})) AS campaigns_below_average,
       (SELECT count(*) FROM ({SOURCES_ABOVE_AVG_CLICK_RATE})) AS sources_above_average,
       (SELECT count(*) FROM subscribers) AS subscriber_count,
       (SELECT count(*) FROM {_PEOPLE} WHERE stage <> 'keep') AS cold_90d,
       (SELECT count(*) FROM {_PEOPLE} WHERE stage = 'suppress') AS cold_180d,
       (SELECT count(*) FROM {_PEOPLE} WHERE opens = 0) AS never_opened
FROM ({ENGAGEMENT_SUMMARY})
"""

ENGAGEMENT_UPSERT = """
SELECT * EXCLUDE (update_id, changed_at),
       if(engagement_id IN (SELECT engagement_id FROM engagement), 'updated', 'inserted')
           AS merge_action
FROM engagement_updates
QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, 'kept' FROM engagement ANTI JOIN engagement_updates USING (engagement_id)
"""

ENGAGEMENT_FEED_PUBLISH = f"""
WITH merged AS (SELECT * EXCLUDE (merge_action) FROM ({ENGAGEMENT_UPSERT})),
emails AS (
    SELECT *, 'stored' AS side FROM merged
    UNION ALL SELECT *, 'removed' FROM (FROM engagement EXCEPT FROM merged)
    UNION ALL SELECT *, 'added' FROM (FROM merged EXCEPT FROM engagement)
), months AS (
    SELECT strftime(open_datetime, '%Y-%m') AS month,
           count(*) FILTER (side = 'removed') AS rows_removed,
           count(*) FILTER (side = 'added') AS rows_added,
           count(*) FILTER (side = 'stored') AS emails_sent,
           coalesce(sum(opened) FILTER (side = 'stored'), 0)::BIGINT AS opens,
           coalesce(sum(clicked) FILTER (side = 'stored'), 0)::BIGINT AS clicks
    FROM emails GROUP BY month
)
SELECT *, CASE WHEN rows_removed + rows_added = 0 THEN 'kept'
               WHEN emails_sent = 0 THEN 'emptied'
               WHEN rows_removed = 0 AND rows_added = emails_sent THEN 'added'
               ELSE 'replaced' END AS load_action
FROM months
"""

SEND_ELIGIBILITY = """
SELECT send_id, subscriber_id FROM sends JOIN subscribers ON signup_date <= send_date
"""

TENURE_DECAY = f"""
SELECT engagement_id, (send_date - signup_date)::INT AS tenure_days,
       if(tenure_days > 0, least(1, 0.25 + pow(0.5, tenure_days / 270)), 0) AS decay_factor
FROM {_KNOWN_MAIL}
"""

TENURE_HALF_LIFE_FIT = f"""
WITH trials AS (
    SELECT *, least(1, 0.25 + pow(0.5, tenure / half_life_days)) AS decay
    FROM (SELECT source, (opened = 1)::INT AS label, send_date - signup_date AS tenure,
                 unnest(range(30, 1081, 30))::INT AS half_life_days
          FROM {_KNOWN_MAIL} WHERE send_date > signup_date)),
bases AS (
    SELECT source, half_life_days, sum(label * decay) / sum(decay * decay) AS base_open_rate
    FROM trials GROUP BY ALL),
good AS (
    SELECT source, count(*) AS emails_used, half_life_days, base_open_rate,
           avg(pow(label - base_open_rate * decay, 2)) AS error
    FROM trials JOIN bases USING (source, half_life_days) GROUP BY 1, 3, 4
    QUALIFY error <= min(error) OVER (PARTITION BY source) + 1e-10)
SELECT * EXCLUDE (error), if(error < 1e-10, 0, error) AS mean_squared_error FROM good
QUALIFY half_life_days = min(half_life_days) OVER (PARTITION BY source)
"""

_SWEEPS = ",".join(f"""
sweep_{number + 1} AS MATERIALIZED (
    SELECT *, (sum(hit) OVER person + 1) / (sum(base) OVER person + 1) AS affinity
    FROM (SELECT send_id, subscriber_id, hit,
                 sum(hit) OVER mailing / sum(affinity) OVER mailing AS base
          FROM sweep_{number} WINDOW mailing AS (PARTITION BY send_id))
    WINDOW person AS (PARTITION BY subscriber_id))""" for number in range(10))

AUDIENCE_ADJUSTED_OPEN_RATE = f"""
WITH sweep_0 AS (
    SELECT send_id, subscriber_id, (opened = 1)::INT AS hit, 1::DOUBLE AS affinity FROM engagement),
{_SWEEPS}
SELECT send_id, {_SENT}, avg(hit) AS open_rate, max(base) AS adjusted_open_rate,
       avg(affinity) AS audience_affinity
FROM sweep_10 GROUP BY ALL
"""

WIN_BACK_RESPONSE = f"""
WITH opens AS (
    SELECT subscriber_id, open_datetime::DATE AS day FROM engagement WHERE opened = 1 OR clicked = 1
), quiet AS (
    SELECT subscriber_id, source, max(day) AS last_day
    FROM subscribers JOIN opens USING (subscriber_id) WHERE day < DATE '2026-03-03'
    GROUP BY ALL HAVING DATE '2026-03-03' - last_day BETWEEN 91 AND 180
), people AS (
    SELECT source, EXISTS (FROM opens WHERE opens.subscriber_id = quiet.subscriber_id
                           AND day BETWEEN DATE '2026-03-03' AND last_day + 180) AS won
    FROM quiet
)
SELECT source, count(*) AS win_back_subscribers, count(*) FILTER (won) AS won_back,
       count(*) FILTER (NOT won) AS suppressed,
       {_percent("won_back", "win_back_subscribers")} AS won_back_pct
FROM people GROUP BY ROLLUP (source)
"""

SEND_FATIGUE = f"""
WITH mail AS (FROM {_CAMPAIGN_MAIL}), pressed AS (
    SELECT opened, clicked, avg(opened) OVER (PARTITION BY subscriber_id) AS own_rate,
           (SELECT count(*) FROM mail AS earlier WHERE earlier.subscriber_id = mail.subscriber_id
            AND mail.send_date - earlier.send_date BETWEEN 1 AND 7) AS recent_emails
    FROM mail
)
SELECT recent_emails, {_SENT}, {_OPENS}, {_CLICKS},
       sum(opened) / nullif(sum(own_rate), 0) AS open_index, {_RATES}
FROM pressed GROUP BY recent_emails
"""

_DAILY_STAGES = """(
    SELECT subscriber_id, day,
           CASE WHEN day - opened_on <= 90 THEN 'keep'
                WHEN day - opened_on <= 180 THEN 'win_back' ELSE 'suppress' END AS stage,
           lag(stage) OVER (PARTITION BY subscriber_id ORDER BY day) AS previous_stage
    FROM (SELECT subscriber_id,
                 unnest(generate_series(signup_date, DATE '2026-06-01', INTERVAL 1 DAY))::DATE
                     AS day
          FROM subscribers) days
    ASOF LEFT JOIN (SELECT DISTINCT subscriber_id AS opener, open_datetime::DATE AS opened_on
                    FROM engagement WHERE opened = 1 OR clicked = 1)
    ON subscriber_id = opener AND day >= opened_on)"""

SUBSCRIBER_STAGE_HISTORY = f"""
SELECT subscriber_id, day AS valid_from,
       coalesce(lead(day) OVER (PARTITION BY subscriber_id ORDER BY day) - 1, DATE '2026-06-01')
           AS valid_to,
       stage, previous_stage
FROM {_DAILY_STAGES} WHERE stage IS DISTINCT FROM previous_stage
"""

DAILY_LIST_HEALTH = f"""
SELECT day, count(*) FILTER (stage = 'keep') AS keep,
       count(*) FILTER (stage = 'win_back') AS win_back,
       count(*) FILTER (stage = 'suppress') AS suppress,
       count(*) FILTER (stage = 'keep' AND previous_stage = 'win_back') AS won_back
FROM {_DAILY_STAGES} GROUP BY day
"""
