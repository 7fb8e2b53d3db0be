"""Link graphs and PageRank for wiki dumps, on PySpark."""

__version__ = "0.1.0"
