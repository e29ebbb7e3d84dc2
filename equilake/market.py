"""Market profile: constants of the exchange group the lake serves.

Operators take these as defaults so the same code can serve another market
by passing a different profile value.
"""

from __future__ import annotations

import datetime as _dt

# Exchanges of the market and the symbol pattern of listed shares.
EXCHANGES = ("HOSE", "HNX", "UPCOM")
SYMBOL_PATTERN = "^[A-Z]{3,4}$"

# Vendor priority, highest first, for choosing one bar per symbol and day.
SOURCE_PRIORITY = ("SSI", "VNDIRECT", "TCBS")

# Source reliability weights of the silver quality score.
SOURCE_RELIABILITY = {"SSI": 1.0, "VNDIRECT": 1.0, "TCBS": 0.9}
DEFAULT_RELIABILITY = 0.7

# Trading sessions (both ends inclusive) and the closing auction, as times of day.
MORNING = (_dt.time(9, 0, 0), _dt.time(11, 30, 0))
AFTERNOON = (_dt.time(13, 0, 0), _dt.time(15, 0, 0))
CLOSING_AUCTION = (_dt.time(14, 45, 0), _dt.time(15, 0, 0))

# Daily price band around the previous close: +7% and -7% as multipliers.
PRICE_LIMIT_UP = 1.07
PRICE_LIMIT_DOWN = 0.93

# Trading days per year for annualizing volatility.
TRADING_DAYS = 252

# Quality rule weights by level.
LEVEL_WEIGHTS = {"CRITICAL": 4, "ERROR": 3, "WARNING": 2, "INFO": 1}

# Message schema: envelope keys, message types per route, enums.
ENVELOPE_KEYS = ("source", "symbol", "timestamp", "message_type", "data", "sequence_id")
ROUTES = {
    "market.ticks": "market_data",
    "market.bars": "market_data",
    "market.indices": "market_data",
    "trading.signals": "trading_signals",
    "risk.events": "risk_events",
}
ROUTE_TYPES = {"market_data": "tick", "trading_signals": "signal", "risk_events": "risk"}
SIGNAL_ACTIONS = ("BUY", "SELL", "HOLD")
RISK_SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
RISK_EVENT_TYPES = (
    "POSITION_LIMIT_BREACH",
    "STOP_LOSS_TRIGGERED",
    "DRAWDOWN_ALERT",
    "VOLATILITY_SPIKE",
    "CORRELATION_BREAKDOWN",
    "LIQUIDITY_WARNING",
)
RISK_SOURCE = "risk_manager"
PORTFOLIO_SYMBOL = "PORTFOLIO"

# Event-time lateness beyond which stream aggregates drop a record.
LATENESS = "2 minutes"
LATENESS_SECONDS = 120

# Retention of the bronze layer, in days.
BRONZE_HOT_DAYS = 7
BRONZE_KEEP_DAYS = 30
# Retention of the other layers: partition columns, days before cold storage (None: never), days kept.
LAYER_RETENTION = {
    "silver": (("year", "month"), 90, 365),
    "gold": (("year", "month"), None, 1095),
    "signals": (("year", "month", "day"), 30, 90),
    "risk_events": (("year", "month"), None, 730),
}

# Exposure limits in VND for one symbol, one sector and all positions.
EXPOSURE_LIMITS = {"SYMBOL": 200_000_000.0, "SECTOR": 500_000_000.0, "PORTFOLIO": 2_000_000_000.0}

# Cost of one change of a position as a share of its value: fee and price impact.
TRADING_COST = 0.0015 + 0.001
