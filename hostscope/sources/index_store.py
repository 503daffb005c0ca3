"""Reading and registering the crawl-partitioned index.

On disk the index is ``<root>/crawl=<name>/*.parquet``; the ``crawl``
column lives only in the directory names.  Every reader passes the
explicit schema, so nothing is inferred from the files, and keeps Spark's
partition discovery, so filters on ``crawl`` prune whole directories.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostscope.schema import CRAWL, INDEX_COLUMNS, INDEX_SCHEMA

# Former names of index columns, keyed by the current name.
COLUMN_ALIASES = {"warc_record_length_av": ("warc_record_length_avg",)}


def _location(location: str | None) -> str:
    loc = location or os.environ.get("HOST_INDEX")
    if not loc:
        raise ValueError("no index location: pass one or set HOST_INDEX")
    return loc.rstrip("/")


def _require_files(df: DataFrame, what: str) -> DataFrame:
    if not df.inputFiles():
        raise ValueError(f"no data files in {what}")
    return df


def scan_index(spark: SparkSession, location: str | None = None) -> DataFrame:
    """The whole index at ``location`` (or ``$HOST_INDEX``), all 43 columns.

    An unset location, a missing directory or one without data files is an
    error, never an empty table.
    """
    loc = _location(location)
    try:
        df = spark.read.schema(INDEX_SCHEMA).parquet(loc)
    except Exception as e:
        raise ValueError(f"cannot read index at {loc}: {e}") from e
    return _require_files(df, loc)


def scan_manifest(spark: SparkSession, manifest: str, bucket: str) -> DataFrame:
    """Only the files a manifest names, as paths relative to ``bucket``.

    The manifest is plain text or gzipped (by its ``.gz`` name), one path
    per line; blank lines are ignored.  The file list is the only thing
    brought to the driver.
    """
    root = bucket.rstrip("/")
    lines = spark.read.text(manifest).select(F.trim("value").alias("p")).where("p != ''")
    paths = [f"{root}/{r.p.lstrip('/')}" for r in lines.collect()]
    if not paths:
        raise ValueError(f"manifest {manifest} names no files")
    return spark.read.schema(INDEX_SCHEMA).option("basePath", root).parquet(*paths)


def scan_glob(spark: SparkSession, pattern: str, base_path: str | None = None) -> DataFrame:
    """The index files matching a ``*`` pattern; ``crawl`` still comes from the path."""
    # Everything before the first crawl folder or wildcard.
    base = base_path or re.split(rf"/(?:{CRAWL}=|[^/]*[*?\[{{])", pattern, maxsplit=1)[0]
    df = spark.read.schema(INDEX_SCHEMA).option("basePath", base).parquet(pattern)
    return _require_files(df, pattern)


def open_index(spark: SparkSession, location: str | None = None, bucket: str | None = None) -> DataFrame:
    """The index that ``location`` (or ``$HOST_INDEX``) names: a folder, a wildcard pattern or a manifest.

    A location with files other than ``*.parquet`` is a manifest.  Its paths
    are relative to ``bucket`` (or ``$HOST_INDEX_BUCKET``), which folders and
    patterns ignore.
    """
    loc = _location(location)
    if re.search(r"[*?\[{]", loc):
        return scan_glob(spark, loc)
    df = scan_index(spark, loc)
    if df.inputFiles()[0].endswith(".parquet"):
        return df
    bucket = bucket or os.environ.get("HOST_INDEX_BUCKET")
    if not bucket:
        raise ValueError(f"{loc} is a manifest: pass the bucket of its paths or set HOST_INDEX_BUCKET")
    return scan_manifest(spark, loc, bucket)


def scan_path_filter(spark: SparkSession, location: str, substring: str) -> DataFrame:
    """Only rows of files whose full path contains ``substring``.

    The test is on ``_metadata.file_path``, which Spark evaluates while
    listing, so other files are never opened.
    """
    df = scan_index(spark, location)
    return df.where(F.col("_metadata.file_path").contains(substring))


def _partition_dirs(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """Data files of each ``crawl=`` directory below ``location``."""
    files = spark.read.format("parquet").load(location).inputFiles()
    by_dir: dict[str, list[str]] = defaultdict(list)
    for f in files:
        by_dir[posixpath.dirname(f)].append(f)
    return by_dir


def _conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """Rename former column names, cast to the target types (a value that does not fit is an error), add missing columns as null."""
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name == CRAWL:
            continue
        names = (field.name, *COLUMN_ALIASES.get(field.name, ()))
        src = next((n for n in names if n in present), None)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols, CRAWL)


def scan_drifted(spark: SparkSession, location: str,
                 target: T.StructType | None = None) -> DataFrame:
    """Crawls whose files disagree on column types or names, read into one schema.

    Directories are grouped by their file schema; each group is read with
    that schema and conformed to ``target`` (by default the index schema
    with 64-bit counts), and the groups are unioned.  Only footers and file
    names are read on the driver.
    """
    if target is None:
        target = T.StructType([
            T.StructField(n, T.LongType() if isinstance(t, T.IntegerType) else t)
            for n, t in INDEX_COLUMNS
        ])
    groups: dict[str, list[str]] = defaultdict(list)
    schemas: dict[str, T.StructType] = {}
    for d in _partition_dirs(spark, location):
        schema = spark.read.parquet(d).schema
        schemas[schema.json()] = schema
        groups[schema.json()].append(d)
    if not groups:
        raise ValueError(f"no data files in {location}")
    parts = []
    for sig, dirs in groups.items():
        file_schema = T.StructType([f for f in schemas[sig].fields if f.name != CRAWL]
                                   + [T.StructField(CRAWL, T.StringType())])
        df = spark.read.schema(file_schema).option("basePath", location).parquet(*dirs)
        parts.append(_conform(df, target))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register ``location`` as external table ``name``, partitioned by crawl, and
    discover its partitions.  Rerun (or call ``recover_partitions``) to see new crawls.
    """
    cols = ", ".join(f"`{n}` {t.simpleString()}" for n, t in INDEX_COLUMNS)
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({CRAWL}) "
        f"LOCATION {_sql_string(location)}"
    )
    recover_partitions(spark, name)
    return spark.table(name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    spark.catalog.recoverPartitions(name)
