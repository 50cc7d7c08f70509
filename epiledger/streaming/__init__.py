"""Structured Streaming jobs over the case and supply topics.

Every job takes a streaming DataFrame of topic messages (a Kafka
subscription or a folder of topic dumps, see :mod:`epiledger.sources.topics`),
a folder for its tables and a checkpoint folder, and returns the started
query.  Re-running a micro-batch, stopping and restarting from the
checkpoint, or splitting the input differently leaves the same tables.
"""
