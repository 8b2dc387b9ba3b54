"""Structured Streaming versions of the silver and gold stages.

The streaming jobs reuse the batch transforms unchanged: a stream of raw
orders is cleaned and validated against a fixed customer table with
stream-static joins, and per-customer totals are kept in the state store.
Sinks are exactly-once: the file sink records committed batches in its log,
and foreachBatch sinks write each batch to a folder named by its batch id, so
a batch replayed after a restart replaces its own output instead of adding
to it. Orders that wait for customers lie in files; a record commits each batch.
"""
