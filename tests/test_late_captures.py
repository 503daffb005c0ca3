"""Merging captures in parts gives the index built from all of them at once."""

import pytest
from pyspark.sql import functions as F

from hostscope.operators.build import build_index
from hostscope.plans import late_captures
from hostscope.plans.late_captures import MergeableIndex
from hostscope.sources.tables import Tables


def test_merging_parts_equals_building_at_once(spark, sf01, workdir, monkeypatch):
    t = Tables(spark, sf01)
    crawls = F.col("crawl").isin("CRAWL-2023-14", "CRAWL-2025-47")
    captures, states, ranks = (x.where(crawls) for x in (t.capture_log, t.crawldb_records, t.graph_ranks))
    part = lambda *n: captures.where((F.col("capture_id") % 10).isin(*n) | (F.col("crawl") == "CRAWL-2023-14") & F.lit(9 not in n and 8 not in n))
    whole = build_index(captures, states, ranks, t.public_suffixes)
    index = MergeableIndex(spark, workdir)
    index.create(part(0, 1, 2, 3, 4, 5, 6, 7), states, ranks, t.public_suffixes)
    before = index.index().checkpoint()
    late = captures.where("capture_id % 10 > 7 and crawl = 'CRAWL-2025-47'")

    with monkeypatch.context() as m:  # a merge that fails before its result is published
        m.setattr(late_captures.quality, "breach_total", lambda report: 1)
        with pytest.raises(ValueError):
            index.merge(late, t.public_suffixes)
    assert index.index().exceptAll(before).isEmpty() and index.merged().isEmpty()

    index.merge(late.where("capture_id % 10 = 9"), t.public_suffixes)
    for _ in range(2):
        index.merge(late, t.public_suffixes)
        got = index.index()
        assert got.columns == whole.columns and got.count() == whole.count()
        assert got.exceptAll(whole).isEmpty()
    assert index.merged().count() == late.select("capture_id").distinct().count()
    files = index.index().where("crawl = 'CRAWL-2023-14'").inputFiles()
    assert files and len({f.split("generation=")[1].split("/")[0] for f in files if "CRAWL-2023-14" in f}) == 1
