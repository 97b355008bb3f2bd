"""Batch jobs, grouped by domain.

Every job is a function ``job(spark, source, ...) -> DataFrame``, where ``source`` is anything that
``open_ledger`` accepts. Jobs that persist their output also take a ``target`` directory and write to
``target/<job>``. A ``.sql`` file next to a job is its reference implementation in plain DuckDB SQL; the
tests compare the job's output against it.
"""
