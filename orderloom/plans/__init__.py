"""Jobs that ingest feeds and load, repair and maintain the ledger."""
