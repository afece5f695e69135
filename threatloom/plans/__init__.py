"""End-to-end jobs over a folder of tables.

Each public function takes a ``SparkSession`` and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns the job's result as
a DataFrame.  Jobs that publish tables write under the session's warehouse
folder (see :mod:`threatloom.session`).
"""
