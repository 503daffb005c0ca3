"""hostscope: per-host web-crawl statistics on Spark.

Builds a crawl-partitioned table with one row per host per crawl from raw
capture logs, crawler URL states and host-graph scores, and answers
questions over it: one site's history, totals for a wildcard domain, a
top-level domain or a host list, rankings, report files, and analyses of
the raw captures and the host link graph.
"""
