"""Incremental jobs over a folder of delivered Parquet files (Structured Streaming).

Each job reads new delivery files with a declared schema, processes every micro-batch
with ``foreachBatch`` and writes idempotently keyed by batch id, so a restart from the
checkpoint neither loses nor double counts rows. Per-day results are recomputed only
for the days a batch touched, from compact state tables partitioned by day.
"""
