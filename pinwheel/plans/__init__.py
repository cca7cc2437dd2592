"""Named jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet dataset per table, and
returns a DataFrame; jobs that write (sinks, streams) write under the session's checkpoint folder and return what
they wrote, read back."""
