"""Predefined queries. Each takes a SparkSession and an input folder and returns a DataFrame.

Most have a reference SQL definition in the `sql` folder, which the tests validate them against.
"""
