"""The jobs: bronze ingest, silver enrichment, gold load, and reports."""
