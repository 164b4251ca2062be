"""fleetlens: Spark-native analytics for engine telemetry and the operational records around it.

The package is organised by layer:

* ``sources``   - declared-schema readers and writers (tables, feeds, archives, sinks)
* ``functions`` - column expressions used inside operators (JSON checks, IPv4 maths, labels)
* ``operators`` - DataFrame -> DataFrame transformations, one per job
* ``plans``     - ready-made jobs ``(spark, data_dir) -> DataFrame`` over the standard tables
* ``streaming`` - Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
