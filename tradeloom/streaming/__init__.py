"""Structured Streaming jobs.

Each job takes ``(spark, input_dir, output_dir)``, starts a stream and returns its ``StreamHandle``. One input table
is the streaming source, and the others are reloaded for every micro-batch. When restarted with the same output
directory, a stream resumes where it stopped.
"""
