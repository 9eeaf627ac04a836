"""ludus: Spark jobs for a game store's catalog, player reviews and recommendations.

Importing the package never starts Spark. Operators are plain functions from
DataFrames to DataFrames (``ludus.operators``); named jobs that read the stored
tables from a folder live in ``ludus.plans``; incremental ingest lives in
``ludus.streaming``.
"""

__version__ = "0.1.0"
