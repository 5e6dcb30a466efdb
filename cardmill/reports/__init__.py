"""Read-only reports. Each is a DataFrame transformation with an entry point that takes ``(spark, input_dir)``."""
