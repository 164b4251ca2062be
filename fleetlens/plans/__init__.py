"""Ready-made jobs over the standard tables.

Each job is a function ``(spark, data_dir, **params) -> DataFrame`` that reads the tables it
needs from ``data_dir`` and returns its result lazily. Jobs that must land data write it under
a fresh folder of the shared root (``spark.checkpoint.dir``) and return what they read back.
"""
