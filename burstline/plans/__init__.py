"""Whole jobs over a folder of tracking tables; each takes (spark, tables_dir).

Reference SQL constants beside the jobs state, in DuckDB's dialect over views
named like the tables, what a job returns; the tests compare the two.
"""
