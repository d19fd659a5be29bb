"""Structured Streaming jobs over file streams of the review and purchase tables.

Incremental state lives in Spark's state store (checkpointed with the query's source
offsets); each micro-batch's changed keys are upserted into a keyed result table.
"""
