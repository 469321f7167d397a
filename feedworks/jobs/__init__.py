"""Ready-made jobs for the insurance feeds.

Each job is a function of a session and an *extract*: a folder of Parquet tables that captures the
feeds, their files and their configuration (see ``extract``). A job that writes does so in a new
``Sandbox``, so the extract is never changed and jobs never see each other's tables.

Beside each module, ``<module>_sql`` states the same results as DuckDB SQL, for the tests.
"""
