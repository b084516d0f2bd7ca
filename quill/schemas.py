"""Schemas of the review data model."""

from pyspark.sql import types as T

# A review as delivered in the JSON-lines dump.
RAW_REVIEW = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)
RAW_REVIEW_FIELDS = [f.name for f in RAW_REVIEW.fields]

# The dump table: a raw review plus its place in the dump.
REVIEW_RECORD = T.StructType(
    RAW_REVIEW.fields
    + [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType())]
)
REVIEW_RECORD_FIELDS = [f.name for f in REVIEW_RECORD.fields]

# A numbered review.
NUMBERED_REVIEW = T.StructType(
    [
        T.StructField("reviewId", T.LongType()),
        T.StructField("reviewerId", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("reviewText", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)

# The twelve-column feature row, in table order.
FEATURE_COLUMNS = [
    "reviewId",
    "reviewerId",
    "min_polarity",
    "helpfulRate",
    "avg_subjectivity",
    "max_subjectivity",
    "avg_polarity",
    "stars",
    "magnitude_polarity",
    "max_polarity",
    "min_subjectivity",
    "max_min_or_max_polarity",
]


def _feature_type(name: str) -> T.DataType:
    if name == "reviewId":
        return T.LongType()
    if name == "reviewerId":
        return T.StringType()
    if name == "stars":
        return T.IntegerType()
    return T.DoubleType()


REVIEW_FEATURES = T.StructType(
    [T.StructField(c, _feature_type(c)) for c in FEATURE_COLUMNS]
)

# The same columns under the lower-case names of the CSV exports.
FEATURE_COLUMNS_LOWER = [c.lower() for c in FEATURE_COLUMNS]
REVIEW_FEATURES_LOWER = T.StructType(
    [T.StructField(c.lower(), _feature_type(c)) for c in FEATURE_COLUMNS]
)

# The predictors of the author model (never the id or the label).
SENTIMENT_PREDICTORS = [
    "helpfulrate",
    "stars",
    "min_polarity",
    "max_polarity",
    "avg_polarity",
    "min_subjectivity",
    "max_subjectivity",
    "avg_subjectivity",
    "max_min_or_max_polarity",
    "magnitude_polarity",
]

SPARSE_VECTORS = T.StructType(
    [
        T.StructField("reviewId", T.LongType()),
        T.StructField("weights", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

FEED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
