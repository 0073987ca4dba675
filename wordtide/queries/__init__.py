"""Predefined jobs over the raw tables of a library of periodicals.

Each takes a session and the folder that contains the tables (see `periodicals`), and returns a
DataFrame. Jobs that write output use a new folder under `spark.checkpoint.dir`. Each module has a
matching `<module>_sql`, an independent DuckDB SQL implementation that the tests compare against.
"""
