"""tickerlake: market-data analytics as Spark DataFrame and Structured Streaming jobs.

The package computes market breadth (the share of listed stocks closing above
their moving averages, next to the market index) and, around it, technical
indicators, trading signals, returns and risk, rankings and screens,
financial-statement reshaping, data-quality checks, news text processing and
streaming bars and alerts.  Every operator is a plain ``DataFrame -> DataFrame``
function that works on all symbols at once.
"""

__version__ = "0.1.0"
