"""Declared schemas of the input tables and of the job outputs."""

from pyspark.sql import types as T

D, S, L, I, TS, B = (T.DoubleType(), T.StringType(), T.LongType(), T.IntegerType(),
                     T.TimestampType(), T.BooleanType())


def struct(*fields) -> T.StructType:
    """A struct type of nullable fields from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAILY_BARS = struct(("date", T.DateType()), ("open", D), ("high", D), ("low", D), ("close", D),
                    ("volume", L), ("name", S), ("ingested_at", TS))

TRADE_PRINTS = struct(("trade_id", L), ("name", S), ("traded_at", TS), ("reported_at", TS),
                      ("price", D), ("volume", L), ("venue", S))

FEED_FILES = struct(("file_id", L), ("file_name", S), ("received_at", TS), ("declared_rows", L))

FEED_LINES = struct(("file_id", L), ("line_no", I), ("text", S))

FORECAST_REQUESTS = struct(("request_id", L), ("name", S), ("model", S), ("requested_at", TS))

LINEITEM_COLUMNS = ["l_orderkey", "l_suppkey", "l_linenumber", "l_quantity",
                    "l_extendedprice", "l_shipdate"]

TABLE_SCHEMAS = {
    "daily_bars": DAILY_BARS,
    "trade_prints": TRADE_PRINTS,
    "feed_files": FEED_FILES,
    "feed_lines": FEED_LINES,
    "forecast_requests": FORECAST_REQUESTS,
}

# The seven model features, in the order the linear weights are reported.
FEATURES = ["open", "high", "low", "close", "volume", "sma20", "rsi14"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["name", "date", "open", "high", "low", "close", "volume"]

EVALUATION = struct(("name", S), ("rows_used", L), ("lr_mae", D), ("lr_rmse", D),
                    ("lr_sqrt_rmse", D), ("rf_mae", D), ("rf_rmse", D), ("rf_sqrt_rmse", D),
                    ("variant", S))

SCORECARD = struct(("name", S), ("model", S), ("mae", D), ("rmse", D),
                   ("next_prediction", D), ("last_date", T.DateType()))
