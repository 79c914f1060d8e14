"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and a thin
``*_report`` function of ``(spark, folder)`` that applies it to the table
``documents`` of a table folder.  Nothing outside this package imports it.
"""
