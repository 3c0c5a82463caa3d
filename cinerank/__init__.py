"""Distributed movie-ratings analytics and recommendation on Spark.

The package turns raw catalog and rating files into a cleaned ratings table,
profiles it, and recommends movies two ways: collaborative filtering with
MLlib's ALS, and content-based scoring over TF-IDF and scaled vote features.

Layout:

* ``sources``   readers and writers for the raw files and staged tables
* ``functions`` column-level helpers (parsing, calendar, labels, hashing, bins)
* ``operators`` DataFrame-to-DataFrame steps (cleaning, profiling, features,
  similarity, ALS)
* ``plans``     whole jobs over a folder of input tables
* ``streaming`` incremental ingestion and running aggregates
"""

__all__ = ["session"]
