"""Named queries: entry points for running each job and report on a directory of raw tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. The logic lives in
``plans``, ``reports``, ``ml`` and ``streaming``; a query only selects inputs and output columns.
"""
