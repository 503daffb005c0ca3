"""Page captures and robots.txt attempts at the edges of the time window, streamed in parts.  All rows are made up."""

from datetime import datetime, timedelta

from hostscope.schema import CAPTURE_LOG_SCHEMA, ROBOTS_LOG_SCHEMA
from hostscope.streaming.robots_checks import close_logs, read_unchecked, run_robots_checks

START = datetime(2025, 3, 1)


def hour(n, seconds=0):
    return START + timedelta(hours=n, seconds=seconds)


def test_unchecked_pages_over_restarts(spark, workdir):
    captures = [(1, "http://a.example/x", 24), (2, "http://a.example/x", 25), (3, "http://www.a.example:80/y", 100), (4, "http://b.example/", 5),
                (4, "http://b.example/", 5), (5, "http://b.example/robots.txt", 50), (6, "http://b.example/", 300), (7, "http://c.example/", 301)]
    attempts = [(1, "http://A.example/robots.txt", 0, 200), (2, "http://b.example/robots.txt", 4, None), (2, "http://b.example/robots.txt", 4, None),
                (3, "http://b.example/robots.txt", 5, None), (4, "http://b.example/robots.txt", 6, 200), (5, "http://a.example/robots.txt", 90, 503),
                (6, "http://b.example/robots.txt", 299, None), (7, "http://c.example/robots.txt", 301, 404)]
    pad = lambda schema, **v: tuple(v.get(f.name) for f in schema)
    args = (f"{workdir}/captures", f"{workdir}/attempts", f"{workdir}/out", f"{workdir}/state")
    for first, last in ((0, 60), (60, 400)):
        rows = [pad(CAPTURE_LOG_SCHEMA, capture_id=i, crawl="C", url=u, fetch_time=hour(h)) for i, u, h in captures if first <= h < last]
        spark.createDataFrame(rows, CAPTURE_LOG_SCHEMA).write.mode("append").parquet(args[0])
        rows = [pad(ROBOTS_LOG_SCHEMA, attempt_id=i, crawl="D", url=u, attempt_time=hour(h), status=s) for i, u, h, s in attempts if first <= h < last]
        spark.createDataFrame(rows, ROBOTS_LOG_SCHEMA).write.mode("append").parquet(args[1])
        run_robots_checks(spark, *args)
    close_logs(spark, *args[:2])
    for _ in range(2):
        run_robots_checks(spark, *args)
        got = {(r.capture_id, r.surt_host_name, r.fetch_time, r.failed_attempts) for r in read_unchecked(spark, args[2]).collect()}
        assert got == {(2, "example,a", hour(25), 0), (4, "example,b", hour(5), 2), (6, "example,b", hour(300), 1)}
