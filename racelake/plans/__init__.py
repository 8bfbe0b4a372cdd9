"""Jobs composed from the operators: ingest, processing, presentation,
audits, analytics, models and the full refresh."""
