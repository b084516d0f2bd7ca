"""Feed deliveries: parsing, quarantine and merging into the review set.

A feed line is stripped of one leading byte-order mark and surrounding
white space, then parsed once into Spark's VARIANT type, which keeps the
JSON type of every field.  That separates a missing or null field from one
of the wrong type (a rating sent as the string "5.0", votes sent as text)
without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.votes import has_vote_pair
from ..schemas import RAW_REVIEW, RAW_REVIEW_FIELDS

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_REQUIRED = ["reviewerID", "reviewText", "overall", "helpful"]


def strip_line(line: Column) -> Column:
    """Drop one leading U+FEFF, then surrounding ASCII white space."""
    no_mark = F.regexp_replace(line, r"^\uFEFF", "")
    return F.regexp_replace(no_mark, r"\A\s+|\s+\z", "")


def _type_of(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _is_numeric(t: Column) -> Column:
    return t.isin(_INTEGRAL + ["FLOAT", "DOUBLE"]) | t.startswith("DECIMAL")


def _typed_field(v: Column, name: str, dtype) -> Column:
    """The field in its review type, NULL when absent or of the wrong type."""
    t = _type_of(v, name)
    simple = dtype.simpleString()
    if simple == "string":
        ok = t == "STRING"
    elif simple == "bigint":
        ok = t.isin(_INTEGRAL)
    elif simple == "double":
        ok = _is_numeric(t)
    else:
        ok = t.isin([f"ARRAY<{i}>" for i in _INTEGRAL] + ["ARRAY<VOID>"])
    value = F.try_variant_get(v, f"$.{name}", simple)
    if simple.startswith("array"):
        ok = ok & F.forall(value, lambda x: x.isNotNull())
    return F.when(ok, value)


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with ``reason`` (NULL for a good line) and, for good
    lines, the typed review fields.

    The parser stops after the first JSON value.  So each line is parsed as the
    first element of an array whose second is the line's digest: only when the
    line is one value and nothing else does the digest come second.  An object
    may repeat a key; the session is set to let that through.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = strip_line(F.col("line"))
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    whole = F.try_variant_get("_framed", "$[1]", "string") == F.md5(text)
    staged = lines.withColumn("_framed", framed).withColumn(
        "_v", F.when(whole, F.variant_get("_framed", "$[0]", "variant"))
    )
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    types = {f: _type_of(v, f) for f in _REQUIRED}
    missing = None
    for f in _REQUIRED:
        cond = types[f].isNull() | (types[f] == "VOID")
        missing = cond if missing is None else (missing | cond)
    fields = {f.name: _typed_field(v, f.name, f.dataType) for f in RAW_REVIEW.fields}
    required_ok = (
        fields["reviewerID"].isNotNull()
        & fields["reviewText"].isNotNull()
        & fields["overall"].isNotNull()
        & fields["helpful"].isNotNull()
    )
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(~required_ok, F.lit("bad_type"))
    )
    return staged.select(
        "file_name", "line_no", "file_time", "line",
        reason.alias("reason"),
        *[fields[n].alias(n) for n in RAW_REVIEW_FIELDS],
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Good lines as typed review records, keyed by (file_name, line_no)."""
    c = classify_feed_lines(lines)
    return c.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *RAW_REVIEW_FIELDS
    )


def quarantine_feed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become review records, as delivered, with a reason."""
    c = classify_feed_lines(lines)
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def arrival(priority: int, file_time: Column, file_name: Column, line_no: Column) -> Column:
    """When and where a state of a review arrived; it orders the states of one review."""
    return F.struct(
        F.lit(priority).alias("p"),
        file_time.cast("timestamp").alias("t"),
        file_name.alias("f"),
        line_no.cast("bigint").alias("l"),
    )


def as_stored(deduped: DataFrame) -> DataFrame:
    """A deduplicated dump in the stored layout: review fields, origin and
    the version key used to decide which copy is newer."""
    return deduped.select(
        *RAW_REVIEW_FIELDS,
        F.lit("dump").alias("origin"),
        arrival(0, F.lit(None), F.col("src_file"), F.col("src_line")).alias("_version"),
    )


def merge_feed(stored: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Merge good feed records into a stored review set by (reviewerID, asin).

    Any feed record beats a dump row; among feed records the latest
    file_time wins, then the larger file_name, then the larger line_no.
    The version key is stored with each row, so merging the same feed
    again changes nothing.  A grouped ``max_by`` keeps the merge a partial
    aggregation: no key's versions are gathered in one task.
    """
    feed = feed_records.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull()).select(
        *RAW_REVIEW_FIELDS,
        F.lit("feed").alias("origin"),
        arrival(1, F.col("file_time"), F.col("file_name"), F.col("line_no")).alias("_version"),
    )
    both = stored.select(*RAW_REVIEW_FIELDS, "origin", "_version").unionByName(feed)
    row = F.struct(*[F.col(c) for c in RAW_REVIEW_FIELDS + ["origin", "_version"]])
    return (
        both.groupBy("reviewerID", "asin")
        .agg(F.max_by(row, F.col("_version")).alias("_r"))
        .select(*[F.col("_r").getField(c).alias(c) for c in RAW_REVIEW_FIELDS + ["origin", "_version"]])
    )


def merged_author_rows(merged: DataFrame) -> DataFrame:
    """Rows that count towards an author after a merge (rating and vote pair
    present), one per (reviewerID, asin)."""
    return merged.where(F.col("overall").isNotNull() & has_vote_pair(F.col("helpful"))).select(
        F.col("reviewerID").alias("reviewerId")
    )



def lateness_report(classified: DataFrame, late_days: int = 7) -> DataFrame:
    """Per delivery date (from ``feed/<date>/...`` in the file name): files,
    good reviews, reviews written more than ``late_days`` before their file
    arrived, the largest such lag in days, and files that arrived after the
    date in their name.  Two small aggregations, joined on the date."""
    # Days are those of UTC, whatever the session's time zone.
    delivery = F.try_to_date(F.regexp_extract(F.col("file_name"), r"feed/(\d{4}-\d{2}-\d{2})/", 1))
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("_arrived") / 86400).cast("int"))
    staged = classified.withColumn("delivery_date", delivery)
    per_file = staged.groupBy("delivery_date", "file_name").agg(F.max("file_time").alias("_arrived"))
    files = per_file.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(arrived > F.col("delivery_date")).alias("late_files"),
    )
    good = staged.where(F.col("reason").isNull())
    lag_days = F.floor(
        (F.unix_timestamp("file_time") - F.col("unixReviewTime")) / F.lit(86400)
    ).cast("bigint")
    reviews = good.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(lag_days > late_days).alias("late_reviews"),
        F.max(lag_days).alias("max_late_days"),
    )
    return files.join(reviews, "delivery_date", "left").select(
        "delivery_date",
        "files",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("late_reviews", F.lit(0)).alias("late_reviews"),
        "max_late_days",
        "late_files",
    )
