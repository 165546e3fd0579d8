"""Spark-native analytics for trip records, tagged text corpora and credit applications.

The library is a set of DataFrame functions grouped by layer:

* ``tessera.functions`` - Column expressions (numeric parsing, tokenizers, keyed randomness).
* ``tessera.sources`` - readers with declared schemas, line parsers and sinks.
* ``tessera.operators`` - reusable relational and learning operators.
* ``tessera.plans`` - end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``tessera.streaming`` - restartable Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
