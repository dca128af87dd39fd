"""Preparation of text corpora for language-model training.

Each module holds one operation and the job that applies it to a folder of
tables. Functions that run Python inside tasks are imported by the executors,
so on a cluster ship this package with ``--py-files``."""
