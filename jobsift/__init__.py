"""jobsift: turn folders of job bulletins and posting feeds into typed, queryable posting records.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so the same code runs over a batch table and over a Structured Streaming
source. Subpackages:

- ``functions``: column-level rules (flattening, first-line titles, regex captures, media kinds).
- ``operators``: DataFrame jobs (extraction, listing hygiene, reports, similarity, feeds).
- ``sources``: readers for text, JSON, CSV and binary intake, batch and streaming.
- ``plans``: publishing (Parquet sinks, partitioned and compacted folders, keyed upserts, SQL).
- ``streaming``: long-running ingestion and monitoring queries.
"""

__version__ = "0.1.0"
