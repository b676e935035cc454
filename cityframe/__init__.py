"""cityframe: Spark-native analytics over city and public-records data.

Every operator is a plain function that takes and returns DataFrames or
Columns built from Spark's own expressions, so Catalyst can prune, push down
and code-generate the whole plan.  Sub-packages:

* ``sources``   -- table, CSV, text and GeoJSON readers and writers
* ``functions`` -- column expressions (dates, addresses, text, projection, trends)
* ``operators`` -- reusable table operators (aggregates, ranking, range and spatial joins)
* ``plans``     -- the end-to-end analyses, one function per published result
* ``streaming`` -- incremental versions of the analyses on Structured Streaming
"""

__version__ = "0.1.0"
