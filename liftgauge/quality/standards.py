"""Data quality expectations for the standard tables: keys, business rules and value ranges."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from liftgauge.quality.constraints import ForeignKey, NotNull, PrimaryKey
from liftgauge.quality.rules import Bounds

EMAIL_PRIMARY_KEYS = (
    PrimaryKey("subscribers", "subscriber_id"),
    PrimaryKey("sends", "send_id"),
    PrimaryKey("engagement", "engagement_id"),
    NotNull(
        "subscribers", ("subscriber_id", "email", "signup_date", "source", "status")
    ),
    NotNull(
        "sends", ("send_id", "campaign_id", "campaign_name", "send_date", "segment")
    ),
    NotNull(
        "engagement", ("engagement_id", "send_id", "subscriber_id", "opened", "clicked")
    ),
)

EMAIL_FOREIGN_KEYS = (
    ForeignKey("engagement", "send_id", parent="sends"),
    ForeignKey("engagement", "subscriber_id", parent="subscribers"),
)

# The expected primary key column of each export.
EXPORT_KEYS = {"customer_export": "customer_id", "order_export": "order_id"}

EXPORT_CONSTRAINTS = (
    *(PrimaryKey(table, key) for table, key in EXPORT_KEYS.items()),
    *(NotNull(table, (key,)) for table, key in EXPORT_KEYS.items()),
    ForeignKey("order_export", "customer_id", parent="customer_export"),
)

ORDER_RANGES = {
    "price": Bounds(0.01, 10_000),
    "quantity": Bounds(1, 100),
    "discount_pct": Bounds(0, 100),
}
AD_LINE_RANGES = dict.fromkeys(
    ("spend", "impressions", "clicks", "conversions", "revenue"), Bounds(low=0)
)
ORDER_REQUIRED_COLUMNS = ("order_id", "customer_id", "price", "quantity")

# The valid channels, segments and date range for campaign data.
CHANNELS = ("Email", "Paid Search", "Social", "Display")
SEGMENTS = ("New", "Returning", "VIP", "Dormant")
CAMPAIGN_PERIOD = (date(2025, 1, 1), date(2025, 6, 30))


def engagement_violation_conditions() -> dict[str, Column]:
    """Return conditions that flag inconsistent engagement rows, keyed by rule name."""
    clicked = col("clicked") == 1
    return {
        "click_without_open": clicked & (col("opened") == 0),
        "click_time_mismatch": clicked != col("click_datetime").isNotNull(),
    }


def campaign_violation_conditions() -> dict[str, Column]:
    """Return conditions that flag invalid ad lines. Nulls fail only in channel and segment."""
    metrics = ("spend", "impressions", "clicks", "conversions", "revenue")
    channel = col("channel")
    segment = col("segment")
    return {
        **{f"negative_{metric}": col(metric) < 0 for metric in metrics},
        "unknown_channel": channel.isNull() | ~channel.isin(*CHANNELS),
        "unknown_segment": segment.isNull() | ~segment.isin(*SEGMENTS),
        "date_out_of_range": ~col("date").between(*CAMPAIGN_PERIOD),
    }
