"""Structured Streaming versions of the cleansing and monitoring jobs.

Each job reads arriving files as a stream and writes to a sink that survives
restarts: appends go to a file sink whose commit log makes them exactly-once;
results that are replaced or merged per micro-batch are written to an
epoch-partitioned folder with partition overwrite, so a micro-batch replayed
after a restart rewrites its own output instead of adding to it.
"""
