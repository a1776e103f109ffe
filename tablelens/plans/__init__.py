"""Named queries and jobs. Every query function takes ``(spark, data_dir)``, where
``data_dir`` holds one ``<table>.parquet`` per input table, and returns a lazy
DataFrame. Module-level ``*_SQL`` constants state the same result in plain SQL
over views named after the tables; the tests compare the two."""
