"""Batch jobs, with one package per data source.

``transforms`` contains the DataFrame transformations and ``job`` the persisted, restartable runs.
``queries`` exposes each result as a function of a session and ``sf_dir``, the directory of raw
input tables. Queries that write tables put them under ``root``, or by default in a scratch
directory that lasts as long as the application. ``sql`` has the equivalent DuckDB SQL for tests.
"""
