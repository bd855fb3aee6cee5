"""Fixed schemas of the tick data model."""

from pyspark.sql import types as T

#: The seven fields of one tick message, as the producer writes them.
TICK_FIELDS = ("coin", "price", "market_cap", "vol_24h", "change_24h", "sentiment", "timestamp")

#: The four market metrics that cleaning zero-fills.
METRICS = ("market_cap", "vol_24h", "change_24h", "sentiment")

TICK = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("vol_24h", T.DoubleType()),
        T.StructField("change_24h", T.DoubleType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

CLEAN_TICK_COLUMNS = ("seq",) + TICK_FIELDS + ("date",)
LAKE_COLUMNS = TICK_FIELDS + ("date",)

LAKE = T.StructType(TICK.fields + [T.StructField("date", T.DateType())])

MESSAGES = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("limit_price", T.DoubleType()),
    ]
)

#: Column order of the settled ledger.
LEDGER_COLUMNS = (
    "account_id", "seq", "ts", "coin", "type", "amount_usd", "price", "limit_price",
    "trade_type", "status", "quantity", "total_usd", "cash_after", "position_after",
)

LEDGER = T.StructType(
    ORDERS.fields
    + [
        T.StructField("trade_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("total_usd", T.DoubleType()),
        T.StructField("cash_after", T.DoubleType()),
        T.StructField("position_after", T.DoubleType()),
    ]
)
