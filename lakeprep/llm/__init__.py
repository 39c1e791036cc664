"""Preparation of text corpora for training language models.

Each module holds one operator that works on DataFrames and can be used on its
own; ``queries`` applies every operator to the corpus tables with production
settings. Intermediate tables go to the folder named by ``spark.checkpoint.dir``,
so the jobs survive lost executors.
"""
