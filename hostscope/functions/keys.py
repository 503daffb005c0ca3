"""Host keys as built-in column expressions.

A host key reverses the DNS labels of a host name and joins them with
commas: ``blog.example.com`` becomes ``com,example,blog``.  Keys of one
domain therefore form one contiguous range, and a wildcard key (one that
ends in a comma) selects a whole subtree with a prefix test.

Everything here is a JVM-side expression, so key extraction stays inside
whole-stage code generation instead of calling Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional scheme, then the authority up to the first '/', '?' or '#',
# then whatever follows it.
_URL_PARTS = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/?#]*)(.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_authority(url: Column | str) -> Column:
    """The text between the scheme's ``//`` and the next ``/``, ``?`` or ``#``."""
    return F.regexp_extract(_col(url), _URL_PARTS, 1)


def url_rest(url: Column | str) -> Column:
    """Everything after the authority: path, query and fragment."""
    return F.regexp_extract(_col(url), _URL_PARTS, 2)


def url_path(url: Column | str) -> Column:
    """Path and query as written, without the fragment; empty when nothing follows the host."""
    return F.regexp_replace(url_rest(url), r"(?s)#.*$", "")


def canonical_host(authority: Column | str) -> Column:
    """Lower-case host with credentials, port, outer dots and one ``www`` label removed."""
    h = F.regexp_replace(_col(authority), r"(?s)^.*@", "")
    h = F.regexp_replace(h, r":[0-9]*$", "")
    h = F.lower(h)
    h = F.regexp_replace(h, r"^\.+|\.+$", "")
    return F.regexp_replace(h, r"^www\.", "")


def host_to_key(host: Column | str) -> Column:
    """``a.b.com`` -> ``com,b,a``."""
    return F.array_join(F.reverse(F.split(_col(host), r"\.")), ",")


def url_key(url: Column | str) -> Column:
    """Host key of a URL or bare host name; empty when the URL has no host."""
    return host_to_key(canonical_host(url_authority(url)))


def reversed_host_to_key(host_rev: Column | str) -> Column:
    """Graph tables store hosts as ``com.example.blog``; the key uses commas."""
    return F.replace(_col(host_rev), F.lit("."), F.lit(","))


def key_tld(key: Column | str) -> Column:
    """The top-level domain of a key is its first comma-separated label."""
    return F.substring_index(_col(key), ",", 1)


def key_display(key: Column | str) -> Column:
    """Dotted host name of a key; a wildcard key ``com,example,`` shows as ``*.example.com``."""
    k = _col(key)
    bare = F.regexp_replace(k, r",$", "")
    dotted = F.array_join(F.reverse(F.split(bare, ",")), ".")
    return F.when(k.endswith(","), F.concat(F.lit("*."), dotted)).otherwise(dotted)


def key_labels_suffix(key: Column | str, n_labels: int) -> Column:
    """The last ``n_labels`` labels of the key's host, dotted (``co.uk`` for 2 of ``uk,co,x``)."""
    labels = F.split(_col(key), ",")
    return F.array_join(F.reverse(F.slice(labels, 1, n_labels)), ".")


def wildcard_prefixes(key: Column | str) -> Column:
    """Every comma-terminated prefix of a key: ``com,a,b`` -> [``com,``, ``com,a,``].

    A host matches a wildcard key exactly when the wildcard is one of these,
    which turns a prefix test against many wildcards into an equi-join.
    """
    labels = F.split(_col(key), ",")
    n = F.size(labels)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(labels, 1, i), ","), F.lit(",")),
    )
    return F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>"))


def classify_selectors_df(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` and ``key`` to each host-list line of ``df``.

    Kinds are ``exact`` (one host), ``wildcard`` (every host below a key that
    ends in a comma), ``skipped`` (a URL with a path, or a blank line) and
    ``invalid``.  Rules:

    * Text with neither ``/`` nor ``.`` is already a key.  A trailing ``,*``
      loses its star; any other ``*`` or a ``,,`` is invalid; text without a
      comma is a top-level-domain wildcard (``va`` -> ``va,``).
    * Anything else is a URL with an optional scheme.  A path other than a
      lone ``/`` makes it skipped; a leading ``*.`` label makes it a
      wildcard, which keeps a ``www`` label after the star; a host containing
      a comma is invalid.

    The rules are applied in three projections so that each intermediate
    value is computed once and the generated code stays small.
    """
    tmp = ["_s", "_t", "_rest", "_host", "_kf", "_uk", "_kfok", "_uok", "_keyform"]
    s = F.col("_s")
    step1 = df.withColumn("_s", F.lower(F.regexp_replace(F.col(line_col), r"(?U)^\s+|\s+$", "")))
    step2 = step1.select(
        "*",
        F.when(s.endswith(",*"), F.substring(s, F.lit(1), F.length(s) - 1)).otherwise(s).alias("_t"),
        url_rest(s).alias("_rest"),
        F.regexp_replace(F.regexp_replace(F.regexp_replace(url_authority(s), r"(?s)^.*@", ""), r":[0-9]*$", ""),
                         r"^\.+|\.+$", "").alias("_host"),
        (~s.contains("/") & ~s.contains(".")).alias("_keyform"),
    )
    host, t = F.col("_host"), F.col("_t")
    wild = host.startswith("*.")
    bare = F.when(wild, F.substring(host, F.lit(3), F.length(host))).otherwise(F.regexp_replace(host, r"^www\.", ""))
    step3 = step2.select(
        "*",
        F.when(~t.contains(","), F.concat(t, F.lit(","))).otherwise(t).alias("_kf"),
        (~t.contains("*") & ~t.contains(",,") & (s != "")).alias("_kfok"),
        F.concat(host_to_key(bare), F.when(wild, F.lit(",")).otherwise(F.lit(""))).alias("_uk"),
        (F.col("_rest").isin("", "/") & (bare != "") & ~bare.contains(",")).alias("_uok"),
    )
    kf, uk = F.col("_kf"), F.col("_uk")
    key = (
        F.when(F.col("_keyform"), F.when(F.col("_kfok"), kf))
        .otherwise(F.when(F.col("_uok") & ~uk.contains(",,"), uk))
    )
    step4 = step3.withColumn("key", key)
    k = F.col("key")
    skipped = s.isNull() | (s == "") | (~F.col("_keyform") & ~F.col("_rest").isin("", "/"))
    kind = (
        F.when(k.endswith(","), F.lit("wildcard"))
        .when(k.isNotNull(), F.lit("exact"))
        .when(skipped, F.lit("skipped"))
        .otherwise(F.lit("invalid"))
    )
    return step4.withColumn("kind", kind).drop(*tmp)
