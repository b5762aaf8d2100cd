"""Sentiment and place analytics over harvested social-media posts, on Spark.

The package turns a raw dump of harvested posts into cleaned captions,
sentiment labels (given or predicted by a TF-IDF naive Bayes model), places
found from hashtags, and reports by label, month, tag and region.

Layout:

* ``sources``   -- declared schemas, readers and writers of stages and lookups
* ``functions`` -- column expressions (caption cleaning, labels, months)
* ``operators`` -- ``DataFrame -> DataFrame`` jobs (cleaning, model, places, reports)
* ``plans``     -- whole jobs that read the input tables and write stages
* ``streaming`` -- Structured Streaming variants of the ingest and report jobs
"""

__version__ = "0.1.0"
