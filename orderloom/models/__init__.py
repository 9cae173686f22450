"""Models fitted on the ledger for prediction, segmentation, anomaly scoring and correction suggestions."""
