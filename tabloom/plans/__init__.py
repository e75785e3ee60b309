"""End-to-end jobs over the project's tables.

Each public job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that write files
put them under the session's checkpoint folder (see ``tabloom.config``).
"""
