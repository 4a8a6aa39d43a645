"""Runnable jobs: each reads the warehouse's tables from a data folder,
composes operators and returns the result as a DataFrame.

Every job has the signature ``job(spark, data_dir, **parameters)``, where
``data_dir`` holds one parquet dataset per input table.  Jobs whose purpose
includes writing (a table, a CSV export, a text report) write under the
folder given as an argument, or under a fresh folder in the session's
checkpoint directory, and return what was written.
"""
