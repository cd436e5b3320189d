"""shopmarts: Spark batch jobs for an online shop's data.

The shop keeps five tables (users, categories, products, orders and order
lines).  This package copies them between stores, rebuilds the four
reporting marts from them every night, reconciles order totals with their
lines, checks keys and constraints, answers analytical questions over the
orders, keeps a few aggregates current from streams and generates
consistent synthetic shops of any size.

Every transform is a pure ``DataFrame -> DataFrame`` function; I/O lives in
:mod:`shopmarts.sources` and whole runs in :mod:`shopmarts.plans`.
"""

__version__ = "0.1.0"
