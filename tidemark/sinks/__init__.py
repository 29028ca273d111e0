"""Sinks: labelled outputs, CSV tables, topics, key-value hashes, search
indexes, relational tables and user writers.

Clients for external stores are injected as factories called once per task,
so the same code runs against a real client on a cluster and a recording
fake in tests. No host, index or credential is stored here.
"""
