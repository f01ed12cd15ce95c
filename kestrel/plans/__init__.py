"""Ready-made jobs over the landed tables; each is ``fn(spark, data_dir) -> DataFrame``."""
