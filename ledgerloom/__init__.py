"""ledgerloom: accounting-API landing data to typed bronze, a flat silver
layer, integrity checks and reports, as Spark DataFrame jobs.

Subpackages: ``sources`` (landed tables), ``functions`` (typing and cleansing
expressions), ``operators`` (flattening, upsert, integrity, graph rounds),
``plans`` (bronze and silver builders, reports), ``streaming`` (snapshot
sinks) and ``jobs`` (``(spark, landing_folder) -> DataFrame`` entry points).
"""
