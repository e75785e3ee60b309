"""tabloom: tabular preparation and model evaluation as Spark DataFrame jobs.

The package turns raw tables into profiled, cleaned, imputed and feature-engineered
tables and into evaluated classifiers. Every operator takes and returns a
``pyspark.sql.DataFrame`` and runs distributed; only fitted statistics and model
parameters ever reach the Spark driver.

Subpackages
-----------
sources    readers and writers (Parquet, CSV, JSON lines, XML, text, JDBC)
functions  column expressions (keyed random draws, normal quantiles, HTML text)
operators  schema-independent DataFrame operators (profile, clean, rates, features,
           splits, models, evaluation, ranking)
plans      the end-to-end jobs over the project's tables
streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
