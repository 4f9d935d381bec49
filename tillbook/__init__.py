"""tillbook: point-of-sale ledger analytics and bulk ledger changes on Spark.

The package is organised as

* ``sources``   - table schemas, readers, writers, backup and restore;
* ``functions`` - ``Column -> Column`` helpers (text cleaning, money and
  time formatting, whole-number coercion) and the reporting clock;
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (reports,
  catalog search, ledger changes, master data, audit, quality checks);
* ``plans``     - ready-to-run jobs that read a data folder and return the
  result of one report or change;
* ``streaming`` - Structured Streaming versions of the jobs whose input
  arrives continuously.
"""

__version__ = "0.1.0"
