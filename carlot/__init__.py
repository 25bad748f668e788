"""carlot: clean, deduplicate and grade used-car classified ads with Spark.

The library is a set of DataFrame -> DataFrame functions (``operators``),
column expressions (``functions``), readers and writers (``sources``),
batch jobs that compose them (``plans``) and Structured Streaming jobs over
the real-time ad feed (``streaming``).
"""

__version__ = "0.1.0"
