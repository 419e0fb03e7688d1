"""Preparing text for language-model training: filters, near-duplicates, mixing and token files.

Every operator takes and returns DataFrames and works on whole texts and whole
tables.  Beside each operator stands a job ``(spark, root)`` that applies it to
the corpus tables under ``root`` (``documents``, ``benchmark``, ``labels``,
``pages``) and returns one row per document or page.
"""
