from tapemill.operators.notifications import (
    NotificationConfig,
    build_trade_notifications,
)
from tapemill.schemas import TRADE_EVENTS
from tests.rows import table

OPEN_TRADE_EVENT = {
    "seq": 1,
    "trade_id": 1,
    "symbol": "ACME",
    "quantity": 10,
    "open_price": 210.5,
    "status": "OPEN",
}


def test_open_notification_renders_null_fields_as_dashes(spark):
    message = build_trade_notifications(
        table(spark, TRADE_EVENTS, [OPEN_TRADE_EVENT])
    ).first()
    assert message.subject == "Trades: ACME position open"
    assert message.body == (
        "Trade update:\n\nSymbol: ACME\nStatus: OPEN\nOpen price: $210.5\nClose price: —\nPnL: —\nQuantity: 10"
    )


def test_close_notification_includes_price_and_pnl_and_uses_custom_config(spark):
    close_event = {
        **OPEN_TRADE_EVENT,
        "symbol": "%s $1",
        "status": "CLOSED",
        "close_price": 225.0,
        "pnl": 145.0,
    }
    # These email addresses are test placeholders.
    config = NotificationConfig(
        "100% desk", "from@example.invalid", "to@example.invalid"
    )
    message = build_trade_notifications(
        table(spark, TRADE_EVENTS, [close_event]), config
    ).first()
    assert (message.sender, message.recipient) == (config.sender, config.recipient)
    assert message.subject == "100% desk: %s $1 position closed"
    assert "Close price: $225.0\nPnL: $145.0\n" in message.body
