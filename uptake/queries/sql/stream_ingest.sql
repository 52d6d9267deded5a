SELECT * FROM ingest_metrics
