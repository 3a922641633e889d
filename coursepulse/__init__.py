"""coursepulse: learning-platform activity analytics on Spark.

The package turns the course activity that an extraction job lands from a
learning platform (rosters, assignment submissions, forum posts, quiz attempts
and grade reports) into typed tables, builds a pseudonymous feature table with
one row per course and student, and analyses it per course: rank correlation,
k-means clustering, an entropy decision tree and per-cluster statistical
profiles.

Every step is a function from DataFrames to DataFrames, keyed by ``course_id``,
so one Spark job covers every course of an institution.

Layout:

* ``sources``   – reading landed tables, web-service replies and feature files
* ``functions`` – column expressions shared by the operators
* ``operators`` – the relational and statistical operators
* ``sinks``     – staging, publication, CSV and JDBC writers
* ``plans``     – named end-to-end jobs taking ``(spark, tables_root)``
* ``streaming`` – Structured Streaming variants of ingestion and refresh
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
