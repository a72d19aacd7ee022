"""sluice: ingestion and metadata analytics as Spark DataFrame and Structured Streaming jobs.

Subpackages:

* ``sources``   - readers for topics (Kafka or landed envelope tables), JDBC tables, CSV drops,
                  synthetic record generators.
* ``functions`` - column-level building blocks: UTF-8 text, lenient integers, JSON events,
                  Avro framing and codec, day-month-year dates, CSV field splitting.
* ``operators`` - DataFrame-to-DataFrame transforms: audits, topic health reports, Avro topic
                  decoding, CSV/JDBC ingestion, catalog graphs, SQL lineage and graph analytics.
* ``streaming`` - Structured Streaming jobs: relays, audit appends, dedup and stateful totals.
* ``plans``     - end-to-end jobs taking ``(spark, root)`` where ``root`` is a folder of Parquet
                  tables; each returns the job's result as a DataFrame.
"""

__all__ = ["session"]
