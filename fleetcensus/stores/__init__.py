"""Storage for job output: Parquet layers, the ledger and the serving database."""
