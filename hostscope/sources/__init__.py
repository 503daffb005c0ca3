"""Readers and writers: raw tables, the crawl-partitioned index, CSV output."""
