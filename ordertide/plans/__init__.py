"""Jobs: each reads stored tables from a folder, runs operators and returns a DataFrame.

A job takes the Spark session and the folder holding the input tables (one
``<name>.parquet`` per table). Jobs that write keep their output under the
session's checkpoint folder.
"""
