"""Batch jobs and reports.

Each takes a SparkSession and ``source``, the directory containing the input tables, and returns a
DataFrame. Jobs that write also take ``output``; if it is omitted, they write to a temporary directory.
"""
