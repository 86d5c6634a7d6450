"""alertlake: Spark jobs that turn hazard-alert feeds into analytics-ready tables.

The library is a set of ``DataFrame -> DataFrame`` functions with I/O at the
edges:

* ``sources``   - declared-schema readers for feed snapshots, locations, polls,
                  recorded lookups and the record-store listing; the feed
                  parser that unnests features.
* ``functions`` - Column expressions: time parsing, labels, text forms of
                  lists, fingerprints and the canonical content hash.
* ``operators`` - reusable relational building blocks: flattening, identity
                  and storage keys, first-write-wins dedup, point-in-polygon
                  matching, high-water-mark routing, connected components.
* ``sinks``     - partitioned JSON, per-record documents, batch NDJSON,
                  Parquet append and partitioned catalog tables.
* ``plans``     - the jobs: bronze ingest, silver enrichment, gold incremental
                  load, and the feed and poll-log reports built on them.
* ``streaming`` - the same jobs driven by Structured Streaming micro-batches.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
