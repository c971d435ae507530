"""Spark jobs that process stock symbols, daily quotes and news for a list of companies.

Each layer builds on those listed before it:

* ``functions``: column expressions for text, numbers, dates and delimited lines.
* ``sources``: tables, files, snapshots and provider requests.
* ``operators``: general-purpose DataFrame operations that tolerate key skew.
* ``plans``: batch jobs and reports, grouped by domain.
* ``streaming``: jobs that update tables incrementally as data arrives.
"""

__version__ = "0.1.0"
