"""Ledger reports, available as DataFrames and file exports."""
