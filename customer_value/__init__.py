"""Customer-value analytics on Spark.

Scores customers on recency, frequency and monetary value (RFM), places them
in segments, predicts their future revenue with boosted trees and
probabilistic purchase models, checks the segments by clustering and builds
summaries and targeting lists. Every operator is a function from DataFrame to
DataFrame that composes with ``DataFrame.transform``; the jobs in
``customer_value.plans`` wire them to the raw tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
