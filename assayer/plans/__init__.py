"""Batch jobs and reports.

Each one is a function of a session, the folder of exported tables and, optionally, the store that keeps what jobs
write. It wires operators to tables, publishes its side effects in one step and returns its result. The ``*_sql``
module beside a group of jobs states the same results in plain DuckDB SQL, which the tests compare them with.
"""
