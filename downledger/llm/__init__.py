"""Operators that clean, score and encode text collections for language-model training.

Each module holds one operator with its general interface and a ready job
``job(spark, data_dir)`` over the ``documents`` or ``pages`` table.
"""
