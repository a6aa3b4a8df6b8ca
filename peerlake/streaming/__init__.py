"""Structured Streaming jobs that incrementally update warehouse tables.

Late events are never dropped and no event is counted twice, so results do not depend on input
order or batching. That rules out watermarks. State is one small row per key, held in Spark's state
store where a streaming aggregation allows, and otherwise in a table written in the same commit.
"""
