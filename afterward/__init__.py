"""Afterward: 30-day hospital readmission analytics on Apache Spark.

``functions`` builds SQL expressions, ``operators`` provides DataFrame transformations, ``ml`` trains and
explains risk models, ``sources`` reads and writes tables, ``plans`` and ``streaming`` contain the batch
and streaming jobs, and ``queries`` runs any of these against a directory of input tables.
"""

__version__ = "0.1.0"
