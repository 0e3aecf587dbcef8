"""Log ingestion: parsing, validation, repair, loading and auditing."""
