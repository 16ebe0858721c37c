"""Constants shared by the jobs."""

# Wall-clock zone of the tick feed: periods and day requests use New York time,
# following daylight saving time (EST or EDT).
NEW_YORK = "America/New_York"

# Bar period types, as stored in the bar table's period_type column.
DAILY = "DAILY"
WEEKLY = "WEEKLY"
MONTHLY = "MONTHLY"
PERIOD_TYPES = (DAILY, WEEKLY, MONTHLY)

# Reasons a feed message cannot become a tick.
BAD_JSON = "bad_json"
BAD_TIME = "bad_time"
BAD_PRICE = "bad_price"

# Key columns.
TICK_KEY = ("market_id", "time_raw")
BAR_KEY = ("market_id", "period_type", "period_date")

# Name of the standard bar refresh in the markets table's aggregation_function.
STANDARD_REFRESH = "ohlc_refresh"
