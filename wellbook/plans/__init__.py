"""The jobs, by subject.

In each subpackage the modules hold functions from DataFrames to DataFrames, ``queries`` runs them
on a folder of tables, and ``sql`` states the same results in plain SQL for cross-checking.
"""
