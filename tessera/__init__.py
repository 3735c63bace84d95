"""Tabular learning jobs on Spark: classify, cluster and regress keyed tables."""
