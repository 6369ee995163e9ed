"""Batch jobs, and the plans over entire input directories that they share with the streams and queries.

Every job takes ``(spark, input_dir, output_dir, run_id)`` and its settings, and returns the completed ``Run``,
from which its output tables can be read. Jobs are idempotent: rerunning with the same run id is always safe.
"""
