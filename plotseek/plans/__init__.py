"""Whole jobs over a folder of input tables.

Every job is a function of a session and that folder, and returns its result as a DataFrame. A job
that also writes something takes ``out_dir``; by default it uses a new folder in the shared
checkpoint folder. Beside each module, one ending in ``_sql`` states the same results in plain
DuckDB SQL, without any concern for speed. The tests hold the jobs to those statements.
"""
