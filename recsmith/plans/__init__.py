"""Jobs: each reads the shop's tables from a root folder and returns (or
writes) one result.  A job that has a plain-SQL statement of its result
carries it as a ``*_SQL`` constant beside it, written for DuckDB over the
same tables registered as views under their names."""
