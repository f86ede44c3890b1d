"""DataFrame operators for any table of entities, periods and indicators.

Each operator takes its DataFrame as the first argument, so operators can be chained with ``DataFrame.transform``.
"""
