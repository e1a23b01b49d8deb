"""Inventory time series on Spark: stock snapshots to movement and trends.

Subpackages:

- ``sources``: tables, deliveries, snapshot folders and CSV reports;
- ``functions``: column functions (parsing, exact rounding, polynomials);
- ``operators``: DataFrame operators (observations, series, movement, trend);
- ``plans``: the named jobs, each a function of (spark, base folder);
- ``streaming``: jobs that keep tables current as deliveries arrive.
"""
