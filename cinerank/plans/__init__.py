"""Whole jobs over a folder of input tables, each taking (spark, folder) and returning a DataFrame."""
