"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``queries``
applies them to a data folder's tables. Text is read as UTF-8 bytes and
handled in whole Arrow batches, so the work per word stays in numpy while
Spark partitions, shuffles and joins the results.
"""
