"""Fixed schemas of the shop's inputs.

Logs and catalogues are headerless text with positional, all-string columns;
nothing is inferred.
"""

from pyspark.sql import types as T

LOG_COLUMNS = ["item_id", "user_id", "action", "v_date", "v_time"]
PRODUCT_COLUMNS = ["item_id", "title", "category", "brand_id", "seller_id"]

LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOG_COLUMNS])
PRODUCT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in PRODUCT_COLUMNS]
)
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("feedback", T.StringType(), True),
        T.StructField("gmt_create", T.StringType(), True),
    ]
)
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)
# The envelope a topic source delivers (Kafka's columns, value as text).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Field separator of the shop's log files and delimited topic (U+0001).
FIELD_SEP = "\u0001"
