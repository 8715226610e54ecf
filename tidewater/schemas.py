"""Fixed schemas of the event tables and the records derived from them.

Nothing is inferred from data: every reader passes one of these.
"""

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),            # epoch seconds
])

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),           # arrival order, unique
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),            # epoch seconds
    T.StructField("vc", T.IntegerType()),         # water level
    T.StructField("ingest_time", T.TimestampType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),            # epoch milliseconds
])

AD_CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),            # epoch seconds
])

LOGIN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),            # epoch seconds
])

ORDER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),            # epoch seconds
])

FILE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),       # broker append time
])

TRAFFIC_LOG = T.StructType([
    T.StructField("seq", T.LongType()),           # arrival order, unique
    T.StructField("source", T.StringType()),      # shop, app or ad
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("ts", T.LongType()),            # epoch milliseconds
])

TABLES = {
    "traffic_log": TRAFFIC_LOG,
    "user_behavior": USER_BEHAVIOR,
    "sensor_readings": SENSOR_READINGS,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "file_lines": FILE_LINES,
    "topic_messages": TOPIC_MESSAGES,
}

# A parsed sensor reading from a message topic (vc is a decimal there).
TOPIC_READING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.DoubleType()),
])
