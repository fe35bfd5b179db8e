"""Structured Streaming jobs that keep warehouse tables up to date.

No job uses a watermark: late data is never dropped, and conflicts are resolved by event time rather
than arrival order. Spark may replay a micro-batch after a failure, so every write is idempotent.
Each job returns its started query. By default the query processes the available data and stops;
with a trigger interval such as `every="30 seconds"`, it keeps running.
"""
