"""URL filters: allow and block rules for hosts and paths.

A rule names a host and the beginning of a path, and fits that host and all its
subdomains.  Every URL is expanded into the pairs of host suffix and path prefix
that some rule could name; the pairs are joined with the rules on a short hash
prefix, confirmed by their full digests, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits of the digest that the join uses.
SHORT = 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (after the first ``://``, ASCII lower case) and path of a URL.

    The host ends at ``/``, ``?`` or ``#``, the path at ``?`` or ``#``.  Both are empty for
    a null URL or one without ``://``.
    """
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    mark = F.locate("://", url)
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def verdicts(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  The longest
    fitting rule wins, counted in characters of host and path; of a rule given
    with both verdicts, block holds.  URLs that no rule fits get a null rule and
    ``default``.  Columns of ``urls`` that have one of the four names are replaced.

    Each distinct host and path is judged once, so neither a busy host nor a
    repeated URL makes more work.  Only shapes (numbers of host labels, path
    lengths) that occur among the rules are expanded; their number is bounded by
    the lengths of rules, not by the data.
    """
    host, path = host_and_path(url)
    urls = urls.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    rules = rules.select(
        F.translate("host", _UPPER, _UPPER.lower()).alias("h"),
        F.coalesce("path", F.lit("")).alias("p"),
        (F.col("verdict") == "block").alias("block"),
    ).where("h is not null and block is not null")
    shapes = rules.select(_labels(F.col("h")).alias("labels"), F.length("p").alias("length")).distinct().collect()
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    def named(shape: object) -> Column:
        suffix = F.substring_index("host", ".", -shape.labels)
        prefix = F.substring("path", 1, shape.length)
        fits = (_labels(F.col("host")) >= shape.labels) & (F.length("path") >= shape.length)
        return F.when(fits & (F.col("host") != ""), F.concat(suffix, prefix))

    sites = urls.select("host", "path").distinct()
    pairs = sites.withColumn("named", F.explode(F.array_compact(F.array(*map(named, shapes)))))
    digest = F.sha2("named", 256)
    pairs = pairs.select("host", "path", F.left(digest, F.lit(SHORT)).alias("short"), digest.alias("digest"))
    text = F.concat("h", "p")
    known = rules.select(
        F.left(F.sha2(text, 256), F.lit(SHORT)).alias("short"),
        F.sha2(text, 256).alias("full"),
        F.struct(F.length(text).alias("length"), "block", text.alias("rule")).alias("found"),
    )
    judged = (
        pairs.join(known, "short")
        .where("digest = full")
        .groupBy("host", "path")
        .agg(F.max("found").alias("_found"))
    )
    result = urls.join(judged, ["host", "path"], "left")
    verdict = F.when(F.col("_found.block"), "block").when(F.col("_found").isNotNull(), "allow")
    return result.withColumns(
        {"rule": F.col("_found.rule"), "verdict": F.coalesce(verdict, F.lit(default))}
    ).drop("_found")
