"""Batch analyses.

Each analysis is a function from DataFrames to a DataFrame, followed by a ``run_`` function that
loads its inputs from a data directory. ``sql/`` holds equivalent plain SQL queries for the tests.
"""
