"""PySpark analytics library: cleaning, joins, aggregates, text search, graph
analytics, chart-ready reshaping and model fitting, all expressed as Spark
DataFrame jobs."""

__version__ = "0.1.0"
