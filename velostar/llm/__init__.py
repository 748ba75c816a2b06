"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation with its own general interface; ``queries``
applies them to whole tables with production parameters.
"""
