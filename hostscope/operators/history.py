"""One host's history across crawls, in the seven named views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hostscope.operators import selection
from hostscope.schema import CRAWL, HOST_VIEWS


def host_history(idx: DataFrame, key: str, view: str) -> DataFrame:
    """``crawl`` then the view's columns for one host, ordered by crawl.

    Rows are selected by key and the key's TLD; crawls without a row stay
    absent and repeated rows stay repeated.
    """
    cols = HOST_VIEWS[view]
    return (
        selection.filter_host(idx, key, with_tld=True)
        .select(CRAWL, *cols)
        .orderBy(CRAWL)
    )
