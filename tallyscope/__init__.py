"""tallyscope: word counts over text streams and health reports for streaming jobs, on Spark.

The library is organised by layer:

* ``functions`` - column expressions (tokenizer, status codes, metric line syntax, time buckets).
* ``sources``   - readers and parsers that turn raw tables, text folders and log lines into typed rows.
* ``operators`` - DataFrame -> DataFrame transformations (counts, rankings, telemetry, metric mapping).
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks.
* ``plans``     - end-to-end jobs that read a folder of tables and return (or write) a result.
"""

__version__ = "0.1.0"
