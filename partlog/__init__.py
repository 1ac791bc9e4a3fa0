"""partlog: DataFrame and Structured Streaming jobs for partitioned message logs.

A message log here is a table (or stream) of broker records -- topic, partition,
offset, key, value, timestamp -- whose values are small JSON messages written by an
HTTP producer and read by consumer groups.  The package decodes those messages
exactly as the consuming service does, reports offsets, lag and group membership,
reconciles the producer's acknowledgements with the log, and runs the producer
and consumer themselves as Spark jobs.

Layout:

* ``functions``  -- column expressions (strict JSON decoding, canonical encoding,
  Go-style durations, UTC time arithmetic, derived ids).
* ``sources``    -- reading the log tables and streams, writing sinks.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- named batch jobs over a folder of tables.
* ``streaming``  -- restartable Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
