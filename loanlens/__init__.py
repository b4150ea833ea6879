"""Loan-application analytics on Spark.

Reports, data-quality checks, feature preparation, nearest-neighbour and
decision-tree default prediction, and prediction scoring, written as
DataFrame operators that run unchanged from a laptop to a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
