"""Wire schemas of the click and order messages and column lists of the layers."""

from pyspark.sql import types as T

CLICK_PAYLOAD = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("anonymous_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
])

ORDER_ITEM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_amt", T.DoubleType()),
    T.StructField("line_total", T.DoubleType()),
])

ORDER_PAYLOAD = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("items", T.ArrayType(ORDER_ITEM)),
    T.StructField("item_count", T.IntegerType()),
    T.StructField("subtotal", T.DoubleType()),
    T.StructField("shipping_cost", T.DoubleType()),
    T.StructField("tax_amt", T.DoubleType()),
    T.StructField("total_amt", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("tracking_number", T.StringType()),
    T.StructField("shipped_at", T.StringType()),
    T.StructField("delivered_at", T.StringType()),
])

# Envelope of a message as read from the broker.
FEED = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])

CLICK_FIELDS = [f.name for f in CLICK_PAYLOAD.fields]
ORDER_FIELDS = [f.name for f in ORDER_PAYLOAD.fields]

BRONZE_CLICK_COLUMNS = (["raw_json", "msg_offset", "topic_partition", "kafka_timestamp"]
                        + CLICK_FIELDS + ["ingested_at", "date_partition"])
BRONZE_ORDER_COLUMNS = (["raw_json", "kafka_timestamp"] + ORDER_FIELDS
                        + ["ingested_at", "date_partition"])

USER_COLUMNS = ["user_id", "email", "username", "first_name", "last_name", "phone", "is_active",
                "segment", "acquisition_channel", "created_at", "updated_at"]
PRODUCT_COLUMNS = ["product_id", "sku", "name", "category", "subcategory", "brand", "price",
                   "discount_pct", "final_price", "stock_qty", "rating", "review_count",
                   "is_active", "created_at", "updated_at"]

# Value domains of the source systems.
EVENT_TYPES = ["page_view", "click", "add_to_cart", "remove_from_cart", "purchase", "search",
               "wishlist_add"]
DEVICES = ["desktop", "mobile", "tablet"]
ORDER_STATUSES = ["pending", "confirmed", "shipped", "delivered", "cancelled", "returned"]
# Statuses that count an order as completed revenue.
COMPLETED_STATUSES = ["confirmed", "shipped", "delivered"]
