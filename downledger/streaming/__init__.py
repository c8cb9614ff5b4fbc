"""Structured Streaming versions of the ingest and the live views.

Sources are file streams over the raw table folders; every query keeps its
progress in a checkpoint under the shared ``spark.checkpoint.dir``.  Sinks are
either Spark's exactly-once file sink, or ``foreachBatch`` writes that are
idempotent per batch (a replayed batch rewrites exactly what it wrote before),
so a stop and restart at any point ends in the same tables.
"""
