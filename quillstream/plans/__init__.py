"""Jobs: each reads the message tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
message tables as ``<name>.parquet``.  Jobs that write (tables, archives,
topics) write into a fresh folder under the shared checkpoint root and return
what they wrote, read back.
"""
