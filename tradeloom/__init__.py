"""Spark jobs that synchronize a back office with its web storefronts.

``functions``  column expressions (CSV, JSON, numbers, dates, storefront ids)
``sources``    input tables, message and response readers, and run-versioned output tables
``operators``  DataFrame transformations for business rules and their skew-safe primitives
``models``     ML models for late deliveries, demand and expected prices
``plans``      restartable batch jobs
``streaming``  Structured Streaming versions of the same pipelines, plus monitoring jobs
``queries``    every result exposed as a function of a SparkSession and an input folder
"""

__version__ = "0.1.0"
