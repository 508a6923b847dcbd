"""The named jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds
one Parquet file per table (``trips``, ``zones``, ``weather``, ``holidays``),
and returns a DataFrame; jobs that persist results also take an output folder
and otherwise write below the session's shared directory."""
