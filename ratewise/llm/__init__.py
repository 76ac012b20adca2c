"""Operations that prepare text corpora for language-model training.

Every module holds one operator with a general interface (DataFrames in and
out) and, beside it, the job that applies it to a folder of tables.  Narrow
intermediate tables are written to the shared folder of ``spark.checkpoint.dir``
(see ``common.stored``), so a lost executor repeats one step, not the chain.
"""
