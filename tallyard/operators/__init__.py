"""Table-agnostic DataFrame transformations, parameterized by column name.

Column names starting with an underscore are reserved for the operators' temporary columns.

Three core operators handle data size and skew, and the rest are built on them:
``joins.lookup_join``, ``windows.with_group_stats`` and ``windows.with_running_aggregates``.
"""
