"""Declared schemas of the raw inputs.

Jobs read their inputs with these schemas instead of inferring them, so a
malformed file fails loudly or yields nulls instead of silently changing types.
"""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MESSAGE = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("sender", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

CHATLOGS = T.StructType([
    T.StructField("conversation_id", T.StringType()),
    T.StructField("account_num", T.LongType()),
    T.StructField("agent_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("messages", T.ArrayType(MESSAGE)),
])

MAILS = T.StructType([
    T.StructField("mail_path", T.StringType()),
    T.StructField("body", T.StringType()),
])

MAIL_LABELS = T.StructType([T.StructField("line", T.StringType())])

# Text fields of a campaign call, in file order.
CAMPAIGN_FIELDS = [
    "age", "job", "marital", "education", "in_default", "housing", "loan",
    "contact", "month", "day_of_week", "duration", "campaign", "pdays",
    "previous", "poutcome", "emp_var_rate", "cons_price_idx", "cons_conf_idx",
    "rate_3m", "staff_count", "y",
]

CAMPAIGN_CALLS = T.StructType(
    [T.StructField("call_id", T.LongType()), T.StructField("source_file", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in CAMPAIGN_FIELDS])

BASKETS = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

FLOWERS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("sepal_length", T.DoubleType()),
    T.StructField("sepal_width", T.DoubleType()),
    T.StructField("petal_length", T.DoubleType()),
    T.StructField("petal_width", T.DoubleType()),
    T.StructField("species", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

DOC_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

BY_NAME = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "chatlogs": CHATLOGS,
    "mails": MAILS,
    "mail_labels": MAIL_LABELS,
    "campaign_calls": CAMPAIGN_CALLS,
    "baskets": BASKETS,
    "flowers": FLOWERS,
    "points": POINTS,
    "doc_lines": DOC_LINES,
}
