"""hackney: load and analyse monthly vehicle trip records with PySpark.

Subpackages: ``functions`` (column functions), ``operators`` (DataFrame
operators), ``sources`` (raw tables, CSV files, the lake and the loaded
tables), ``plans`` (the jobs) and ``streaming`` (Structured Streaming jobs).
"""
