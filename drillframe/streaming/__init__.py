"""Structured Streaming jobs for rig telemetry, incoming well logs and retail transactions.

Each job has a ``start_...`` function that returns the running query and a ``read_...`` function
for its output. A job stores its tables and checkpoint in one output folder. When restarted on
that folder, it resumes from the checkpoint with exactly-once semantics. With ``drain`` it stops
after processing all available data; otherwise it runs until stopped.
"""
