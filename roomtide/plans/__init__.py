"""Batch jobs: each reads input tables, applies operators, writes any outputs and returns its result.

A job is called as ``job(spark, data_dir, store_dir=None, **parameters)``; see ``Workspace`` for the two
directories. Every module lists its jobs in ``__all__``, which the CLI uses to discover them.
"""
