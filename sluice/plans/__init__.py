"""End-to-end jobs taking ``(spark, root)``, where ``root`` is a folder of Parquet tables."""
