"""Predefined queries. Each takes a session and `sf_dir`, a source folder, and returns a DataFrame.

`airtally.sources.tables` lists the tables in a source folder. Queries that need only the star
tables also accept a warehouse. Queries never modify their input folder: those that write use a
scratch warehouse and return the data read back from it.

Most queries have a matching `..._SQL` constant, a minimal reference implementation in DuckDB SQL.
The tests compare each query's result against it.
"""
