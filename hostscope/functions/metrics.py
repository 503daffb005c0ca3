"""Status buckets, language tests and the integer rounding rules of the index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostscope.schema import STATUS_BUCKETS_STORED


def status_bucket(status: Column | str) -> Column:
    """Name the one bucket an HTTP status falls in.

    The buckets are disjoint: ``3xx`` and ``4xx`` hold only the codes no
    named bucket takes, and ``other`` takes null, 0, negatives, 2xx other
    than 200, and 600 and above.
    """
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s == 200, F.lit("200"))
        .when(s.isin(301, 308), F.lit("redirPerm"))
        .when(s.isin(302, 307), F.lit("redirTemp"))
        .when(s == 304, F.lit("notModified"))
        .when(s.between(300, 399), F.lit("3xx"))
        .when(s.isin(404, 410), F.lit("gone"))
        .when(s.between(400, 499), F.lit("4xx"))
        .when(s.between(500, 599), F.lit("5xx"))
        .otherwise(F.lit("other"))
    )


def bucket_counts(bucket: Column, prefix: str, where: Column | None = None) -> list[Column]:
    """One ``count_if`` per status bucket, named ``<prefix>_<bucket>``."""
    out = []
    for b in STATUS_BUCKETS_STORED:
        cond = bucket == b if where is None else (where & (bucket == b))
        out.append(F.count_if(cond).alias(f"{prefix}_{b}"))
    return out


def pct_half_up(count: Column, total: Column) -> Column:
    """Integer share 0-100 of ``count`` in ``total``, rounded half up; 0 for an empty total.

    Equal to ``(200 * count + total) div (2 * total)`` in integers.
    """
    share = F.floor(
        F.try_divide(count.cast("double") * 200 + total.cast("double"), total.cast("double") * 2)
    )
    return F.when(total > 0, share).otherwise(F.lit(0)).cast("int")


def round_half_up_int(x: Column) -> Column:
    """``floor(x + 0.5)`` as an integer."""
    return F.floor(x + F.lit(0.5)).cast("int")


def primary_language(languages: Column | str) -> Column:
    """First code of a comma-separated language list, trimmed and lower-cased; null if empty."""
    c = F.col(languages) if isinstance(languages, str) else languages
    first = F.lower(F.trim(F.substring_index(c, ",", 1)))
    return F.when(first != "", first)


def has_language(languages: Column | str, code: str) -> Column:
    """True when any code of the list, trimmed and lower-cased, equals ``code``."""
    c = F.col(languages) if isinstance(languages, str) else languages
    return F.coalesce(
        F.exists(F.split(c, ","), lambda x: F.lower(F.trim(x)) == F.lit(code.lower())),
        F.lit(False),
    )


def is_robots_url(url: Column | str) -> Column:
    """A robots.txt fetch: the URL path is exactly ``/robots.txt`` (query and fragment ignored)."""
    c = F.col(url) if isinstance(url, str) else url
    return F.coalesce(c.rlike(r"(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?#]*/robots\.txt(?:[?#].*)?$"),
                      F.lit(False))
