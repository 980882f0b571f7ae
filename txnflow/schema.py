"""Field names and layouts of the transaction record and the stores written from it."""

from pyspark.sql import types as T

# The 12 keys of a transaction message, in the producer's order.
FIELDS = [
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productPrice",
    "productQuantity",
    "productBrand",
    "currency",
    "customerId",
    "transactionDate",
    "paymentMethod",
    "totalAmount",
]

DOUBLE_FIELDS = ["productPrice", "totalAmount"]
INT_FIELDS = ["productQuantity"]
STRING_FIELDS = [f for f in FIELDS if f not in DOUBLE_FIELDS and f not in INT_FIELDS]

# Ledger layout: the parsed event time replaces the text date, amounts are stored in cents.
LEDGER_COLUMNS = [
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productPrice",
    "productQuantity",
    "productBrand",
    "currency",
    "customerId",
    "transactionDatetime",
    "paymentMethod",
    "totalAmount",
]

# Snake-case layout of the replay table, bound to FIELDS by position.
SNAKE_COLUMNS = [
    "transaction_id",
    "product_id",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "product_brand",
    "currency",
    "customer_id",
    "transaction_date",
    "payment_method",
    "total_amount",
]

MONEY = T.DecimalType(10, 2)
WINDOW_MONEY = T.DecimalType(18, 2)


def field_type(name: str) -> T.DataType:
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    if name in INT_FIELDS:
        return T.IntegerType()
    return T.StringType()


TRANSACTION = T.StructType([T.StructField(f, field_type(f)) for f in FIELDS])

LEDGER = T.StructType(
    [
        T.StructField(
            c,
            MONEY
            if c in DOUBLE_FIELDS
            else T.TimestampType()
            if c == "transactionDatetime"
            else field_type(c),
        )
        for c in LEDGER_COLUMNS
    ]
)

SNAKE = T.StructType(
    [
        T.StructField(s, T.TimestampType() if s == "transaction_date" else field_type(f))
        for s, f in zip(SNAKE_COLUMNS, FIELDS)
    ]
)

# The topic export / Kafka record layout.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

MESSAGE_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["msg_ts", "partition", "offset"]
