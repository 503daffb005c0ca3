"""Named jobs: each reads the tables of a data folder and answers one question.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``<table>.parquet`` files, and returns a lazy DataFrame.  Parameters such
as the host, crawl or list default to the values of the standard reports
and can be overridden by keyword.
"""
