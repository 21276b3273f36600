"""walkshed: home-to-grocery accessibility analysis on Apache Spark.

The package turns OpenStreetMap data into store and building tables, matches
every home to its nearest grocery store, and measures walking or driving
distance and time over the street network, all as DataFrame jobs.

Modules:

* ``functions``: column expressions (geometry, GeoJSON, tags, EWKB).
* ``sources``: readers for raw map tables, PBF extracts and SQL dumps.
* ``operators``: reusable DataFrame operators (spatial joins, routing, router exchange).
* ``plans``: end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming``: the continuous router-reply update job.
"""

__version__ = "0.1.0"
