"""Incremental and continuous jobs over landed trip deliveries (Structured Streaming).

A landing folder receives one file per delivery; the file source picks files up
in arrival order, a bounded number of whole deliveries per micro-batch, and the
checkpoint folder records progress so a restart resumes after the last committed
batch. Sinks are either the exactly-once file sink or ``foreachBatch`` writing one
folder per batch with overwrite, so a replayed batch replaces its own output.
"""
