"""Render email notifications for trade events into a table. Delivery is left to a mail gateway."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_string, lit, lower, when

from tapemill.functions.numbers import to_shortest_string
from tapemill.schemas import LONG, TEXT, record

MESSAGE_SCHEMA = record(seq=LONG, sender=TEXT, recipient=TEXT, subject=TEXT, body=TEXT)

# Message templates, and the placeholder for amounts that are null while a lot is open.
_SUBJECT_TEMPLATE = "%s: %s position %s"
_BODY_TEMPLATE = """Trade update:

Symbol: %s
Status: %s
Open price: %s
Close price: %s
PnL: %s
Quantity: %s"""
_NULL_AMOUNT_PLACEHOLDER = "—"


@dataclass(frozen=True)
class NotificationConfig:
    """Email settings shared by all notifications."""

    subject_prefix: str = "Trades"
    sender: str = "alerts@example.invalid"
    recipient: str = "desk@example.invalid"


DEFAULT_NOTIFICATION_CONFIG = NotificationConfig()


def _format_dollars(column: str) -> Column:
    amount = col(column)
    return when(amount.isNull(), _NULL_AMOUNT_PLACEHOLDER).otherwise(
        concat(lit("$"), to_shortest_string(amount))
    )


def build_trade_notifications(
    events: DataFrame, config: NotificationConfig = DEFAULT_NOTIFICATION_CONFIG
) -> DataFrame:
    """Build one message per trade event. Supports both batch and streaming DataFrames."""
    amounts = map(_format_dollars, ("open_price", "close_price", "pnl"))
    return events.select(
        "seq",
        lit(config.sender).alias("sender"),
        lit(config.recipient).alias("recipient"),
        format_string(
            _SUBJECT_TEMPLATE, lit(config.subject_prefix), "symbol", lower("status")
        ).alias("subject"),
        format_string(_BODY_TEMPLATE, "symbol", "status", *amounts, "quantity").alias(
            "body"
        ),
    )
