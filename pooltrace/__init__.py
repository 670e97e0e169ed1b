"""Spark-native processing of Ethereum node telemetry.

Three flows turn raw node output into typed tables:

* transaction-pool dumps -> flattened transactions -> ``transactions``,
  ``snapshots`` and ``authorizations`` (set-code, type-4, tuples);
* node trace logs -> per-minute counts of discarded transactions
  (``geth_metrics`` and ``geth_metrics_summary``);
* memory-statistics logs -> a deduplicated ``memstats`` series.

Every step is a ``DataFrame -> DataFrame`` transform built from Spark's own
functions, so the same code runs in batch and under Structured Streaming.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
