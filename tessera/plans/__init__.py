"""End-to-end jobs, one function of (spark, data_dir) per query."""
