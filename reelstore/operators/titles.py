"""Titles: copies grouped by name (ignoring case and accents) and year.

A movies row is one physical copy.  Copies of one title share name and
year, but the store's data spells a title in several ways (upper case, an
accent dropped).  The grouping runs on the movies dimension only -- one
aggregate over copies -- and yields ``movie_id -> (title, year)``; fact tables
then reach their title by an equi-join on ``movie_id`` and aggregate by the
plain label, so no collated comparison runs per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstore.functions.text import folded


def title_of_copy(movies: DataFrame) -> DataFrame:
    """``movie_id, title, year``: each copy with its title's label (smallest spelling)."""
    keyed = movies.select("movie_id", "name", "year", folded("name").alias("title_key"))
    labels = keyed.groupBy("title_key", "year").agg(F.min("name").alias("title"))
    return keyed.join(labels, ["title_key", "year"]).select("movie_id", "title", "year")
