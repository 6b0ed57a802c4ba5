"""Semantic analytics of labelled text on Spark.

Embed text columns, find rows unusual for their label, audit labels against
label centroids, find similar and duplicate rows, cluster and project vectors,
and run the same analyses on streams, all as PySpark DataFrame jobs.
"""
