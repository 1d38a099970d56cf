"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages), and the job that
applies it to the tables of a folder. Per-document work runs in Arrow batches inside Spark
tasks; everything that compares or counts across documents is a join or a grouped aggregate.
"""
