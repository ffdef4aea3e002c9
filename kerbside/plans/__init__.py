"""Predefined jobs. Each takes a SparkSession and the input directory and returns a DataFrame.

Each ``*_sql`` module holds DuckDB reference queries for the matching jobs; tests compare the two.
"""
