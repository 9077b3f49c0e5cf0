"""Structured Streaming jobs over the ingest log and the JSON export lines.

Every job reads its source as a file stream, keeps its state in a checkpoint folder and
writes each micro-batch to its own ``batch_id=<n>`` folder of a sink table, replacing that
folder if the batch is replayed. A stop at any point followed by a restart on the same
checkpoint therefore neither loses nor repeats a batch. The jobs run with an
``availableNow`` trigger: they process what has arrived and stop.
"""
