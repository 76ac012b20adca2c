"""ratewise: rating analytics and additive effect models on Spark DataFrames.

The package reads a rating log and a movie catalogue (as Parquet tables or raw
``::``-delimited text), cleans and joins them, draws reproducible stratified
hold-outs, profiles the data, and fits, tunes and scores a regularised additive
model ``mu + b_movie + b_user + b_genres + b_year``.  Every step is a Spark job
built from DataFrame expressions, so the same code runs on a laptop and on a
cluster.

Layout:

* ``sources``    readers and parsers for the tables and raw text lines
* ``functions``  column expressions and small numeric helpers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``
* ``streaming``  the continuous versions of ingest and counting
"""

__all__ = ["session", "store"]
