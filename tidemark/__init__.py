"""tidemark: event analytics on Spark SQL and Structured Streaming.

Plain ``DataFrame -> DataFrame`` functions for running aggregates, time,
session and count windows, late data, stateful alerts, stream
reconciliation and event-pattern matching, plus connectors and ready-made
jobs over sensor, shop, marketing, ad, order and login logs.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
