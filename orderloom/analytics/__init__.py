"""Spend, billing, goods and supplier analytics on the loaded ledger."""
