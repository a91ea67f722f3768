"""End-to-end jobs: each takes ``(spark, data_dir)``, reads the tables it needs and returns a DataFrame."""
