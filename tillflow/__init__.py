"""tillflow: customer feature engineering, scoring and latency monitoring on Spark.

The library turns retail invoice lines into running per-customer features, joins
them to live events, scores those events with a segmentation model and reports
prediction latency per event-time minute.  Every job is a DataFrame plan; the
few stateful streaming operators use ``applyInPandasWithState``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
