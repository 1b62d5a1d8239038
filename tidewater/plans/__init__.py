"""Complete jobs in their stored-replay form: ``(spark, folder) -> DataFrame``."""
