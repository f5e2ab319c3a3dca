"""tidemark: event-stream analytics as plain Spark DataFrame functions.

The package turns click, sensor, payment, control and message-bus records into
running aggregates, event-time windows, watermark audits, joins, reconciliations
and keyed-state reports.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and the same
code serves batch tables and, where noted, Structured Streaming.

Layout:

* ``tidemark.sources``   - table readers with explicit schemas, text folders,
  message-bus record decoding and a replayable user-defined stream source.
* ``tidemark.functions`` - column expressions: tokenising, strict number
  parsing, epoch-millisecond time helpers.
* ``tidemark.operators`` - the operators: record transforms, ordered scans
  (running aggregates that stay parallel under key skew), windows, watermarks,
  joins, reconciliation, timers and approximate aggregates.
* ``tidemark.streaming`` - streaming jobs: landing-folder ingest, quarantine,
  rolling file sink, labelled outputs, keyed state with timers, upserted tables.
* ``tidemark.plans``     - named jobs binding the operators to the tables, and
  the command-line entry point ``python -m tidemark``.
"""

__version__ = "0.1.0"
