"""Operators for preparing text corpora to train language models on.

Each module takes a DataFrame of documents (``doc_id``, ``text`` and, where it needs them,
``lang`` and ``source``), reads only those columns, and has a function of ``(spark, data_dir)``
that applies it to the whole ``documents`` table of a data folder.
"""
