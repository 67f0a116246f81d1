"""Named queries. Each takes a session and the folder of the fleet's tables.

A query that runs a job writes into a new scratch folder and returns what it reads back. Beside
each module, ``*_sql`` restates its results in plain DuckDB SQL, which the tests compare them with.
"""
