"""Chain-specific settings not available in any feed. Operators take them as parameters with these defaults."""

from datetime import date, datetime
from types import MappingProxyType

# Run date used when the caller does not pass one. Jobs never read the system clock, so runs are reproducible.
DEFAULT_RUN_DATE = date(2022, 9, 5)

# Predecessor store -> the successor store that inherits its sales history.
STORE_SUCCESSORS = MappingProxyType({561: 571})

# Store without promotions of its own -> the store whose promotions it runs.
PROMO_SOURCE_STORES = MappingProxyType({956: 1463, 1521: 1463})

# Reference store whose daily demand curve is used as a proxy for the whole chain.
SEASON_CURVE_STORE = 1354

# Date from which child items were available for sale, regardless of when they first sold.
CHILD_ITEMS_SINCE = date(2021, 3, 9)

# Backtests train on promotions that started before this date and are evaluated on the rest.
BACKTEST_START = date(2020, 1, 1)

# Timestamps of past supplier merges. Only used when replaying the supplier terms from an empty state.
PAST_SUPPLIER_MERGES = (datetime(2022, 8, 1),)
