"""Document ingestion, vector search and question answering as PySpark jobs.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``plans`` batch jobs and ``streaming`` streaming jobs. ``queries`` runs each of them on a folder of tables.
"""

__version__ = "0.1.0"
