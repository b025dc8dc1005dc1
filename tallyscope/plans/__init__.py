"""End-to-end jobs over a folder of tables.

Every public function here takes ``(spark, folder)`` - a SparkSession and the folder that holds
the workload's Parquet tables - reads what it needs and returns a DataFrame. Jobs that write
(ranked outputs, stores, stream sinks) put their files under the session's shared checkpoint
folder and return the table they wrote, read back.

Constants ending in ``_SQL`` state the same results in plain SQL over views named like the
tables; tests run them in DuckDB as an independent check.
"""
