"""Event detection over geotagged social posts, built on Spark.

The package turns a raw feed of JSON messages into located posts, trains and
applies a hashed-term Naive Bayes classifier, annotates posts with hashtags,
lemmatised terms and named entities, and publishes detected events as GeoJSON
for a live map.  Everything is expressed as DataFrame, MLlib or Structured
Streaming plans, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions``  column expressions (JSON messages, text, geometry, categories)
* ``sources``    readers and writers for feed lines, CSV archives and event folders
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs that read tables and return a result DataFrame
* ``streaming``  Structured Streaming jobs and their run helpers
"""

__all__ = ["session"]
