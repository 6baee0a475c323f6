"""End-to-end jobs bound to a folder of tables; each takes ``(spark, folder)`` and returns a DataFrame."""
