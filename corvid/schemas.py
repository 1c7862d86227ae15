"""Declared schemas of the inputs.  Declaring them skips inference and pins types."""

from pyspark.sql import types as T

#: Match events, the twelve columns the football jobs read (by name from Parquet).
MATCH_EVENTS = T.StructType(
    [
        T.StructField("eventId", T.LongType()),
        T.StructField("competition", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("matchId", T.LongType()),
        T.StructField("homeTeam", T.StringType()),
        T.StructField("awayTeam", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("eventTeam", T.StringType()),
        T.StructField("eventPlayerId", T.LongType()),
        T.StructField("eventPeriod", T.StringType()),
        T.StructField("eventTime", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

#: Game-sales export, bound by position to a headed, pipe-separated CSV.
GAME_SALES = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("na_sales", T.DoubleType()),
    ]
)

#: Retail order lines, as the headerless stream files carry them.
RETAIL_SALES = T.StructType(
    [
        T.StructField("orderId", T.StringType()),
        T.StructField("orderDate", T.DateType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("productId", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subCategory", T.StringType()),
        T.StructField("productPrice", T.DoubleType()),
        T.StructField("productCount", T.IntegerType()),
        T.StructField("shipDate", T.DateType()),
        T.StructField("shipMode", T.StringType()),
        T.StructField("sourceFile", T.StringType()),
    ]
)

#: Image metadata fields the image jobs use, in output order.
IMAGE_METADATA_FIELDS = [
    ("hexcode", T.StringType()),
    ("annotation", T.StringType()),
    ("group", T.StringType()),
    ("subgroup", T.StringType()),
    ("order", T.LongType()),
    ("tags", T.ArrayType(T.StringType())),
]
