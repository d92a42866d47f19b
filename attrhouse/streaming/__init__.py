"""Structured Streaming jobs that keep stored tables up to date.

Data can arrive weeks late and be redelivered at any time, so no watermark could bound the state.
State is therefore kept in the stored tables rather than in Spark's state store. Each micro-batch
merge is idempotent and order-independent, which gives exactly-once results.
"""
