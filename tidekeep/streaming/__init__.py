"""Structured Streaming jobs over log tables and change feeds.

Sources are file streams (one micro-batch per arriving file or per trigger
limit); every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers whose outputs and publishes are tagged with the batch
id, so a batch replayed after a failure replaces its own output instead of
adding to it.
"""
