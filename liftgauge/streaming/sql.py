"""DuckDB reference queries that tests compare against the final contents of the live tables."""

from liftgauge.campaigns.sql import DAILY_ROAS
from liftgauge.mailing.sql import (
    ENGAGEMENT_BY_SEND,
    ENGAGEMENT_UPSERT,
    SUBSCRIBER_RECENCY,
)
from liftgauge.quality.sql import ORDER_COLUMN_QUALITY

STREAM_CAMPAIGN_FUNNEL = ENGAGEMENT_BY_SEND

STREAM_SUBSCRIBER_RECENCY = SUBSCRIBER_RECENCY

STREAM_DAILY_ROAS = DAILY_ROAS

STREAM_QUALITY_MONITOR = ORDER_COLUMN_QUALITY

STREAM_ENGAGEMENT_UPSERT = f"""
SELECT send_id, count(*) AS emails_sent, sum(opened)::BIGINT AS opens,
       sum(clicked)::BIGINT AS clicks, count(changed_at) AS emails_updated,
       max(changed_at) AS last_changed_at
FROM ({ENGAGEMENT_UPSERT})
LEFT JOIN (SELECT engagement_id, max(changed_at) AS changed_at FROM engagement_updates GROUP BY 1)
    USING (engagement_id)
GROUP BY 1
"""

STREAM_HOURLY_ACTIVITY = """
SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (kind = 'open') AS opens,
       count(*) FILTER (kind = 'click') AS clicks
FROM (SELECT 'open' AS kind, engagement_id, open_datetime AS moment
      FROM engagement_updates WHERE opened = 1
      UNION
      SELECT 'click', engagement_id, click_datetime FROM engagement_updates WHERE clicked = 1)
WHERE moment IS NOT NULL GROUP BY 1
"""
