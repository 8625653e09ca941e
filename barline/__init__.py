"""barline: prepare, forecast and score many daily market series on Spark.

The library is a set of DataFrame operators (``operators``), readers and writers
(``sources``), column expressions (``functions``), per-series models
(``models``), composed jobs over a folder of tables (``plans``) and
Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
