"""Queries that expose each library result as a ``(spark, data_dir) -> DataFrame`` function with default settings.

A batch job query runs the whole job into a new directory on shared scratch storage, then reads back and returns
its main table. A streaming query runs the stream until it has processed all available input.

``sql/`` defines the expected results independently in DuckDB SQL, for the tests to compare against.
"""
