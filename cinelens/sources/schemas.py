"""Fixed schemas of the catalogue tables.

Tab-separated source files bind their fields to these columns by position, so the
header names in a file never matter.
"""

from pyspark.sql import types as T

TITLES = T.StructType([
    T.StructField("title_id", T.StringType()),
    T.StructField("title_type", T.StringType()),
    T.StructField("title", T.StringType()),
])

PEOPLE = T.StructType([
    T.StructField("person_id", T.StringType()),
    T.StructField("person_name", T.StringType()),
])

CREDITS = T.StructType([
    T.StructField("title_id", T.StringType()),
    T.StructField("ordering", T.IntegerType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("characters", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("title_id", T.StringType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("votes", T.IntegerType()),
])

RATING_UPDATES = T.StructType([
    T.StructField("title_id", T.StringType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

TSV_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("analysis", T.StringType()),
    T.StructField("show_num", T.StringType()),
    T.StructField("order_flag", T.StringType()),
])

TABLE_SCHEMAS = {
    "titles": TITLES,
    "people": PEOPLE,
    "credits": CREDITS,
    "ratings": RATINGS,
    "rating_updates": RATING_UPDATES,
    "tsv_lines": TSV_LINES,
    "report_requests": REPORT_REQUESTS,
}

# Source file name of each catalogue table in a delivery.
TSV_FILE_NAMES = {
    "titles": "title.basics.tsv",
    "people": "name.basics.tsv",
    "credits": "title.principals.tsv",
    "ratings": "title.ratings.tsv",
}
