"""Spark analytics for geotagged, timestamped, multi-label service reports.

The package turns raw complaint-report exports into a typed report table and
computes the dashboard, map and tag-graph datasets from it, entirely as Spark
DataFrame jobs:

* ``sources``    - CSV and Parquet readers and writers, the keyed clean-table cache
* ``functions``  - column expressions (time parsing, tag parsing, grid snapping, ...)
* ``operators``  - DataFrame-in, DataFrame-out transforms and aggregates
* ``graph``      - tag co-occurrence graph, centralities and Louvain communities
* ``streaming``  - Structured Streaming versions of the load and running counts
* ``plans``      - whole jobs that read the input tables and write their outputs
"""

__all__ = ["functions", "operators", "sources", "graph", "streaming", "plans"]
