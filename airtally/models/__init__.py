"""Models fitted to emissions returns: forecasting, peer grouping and withheld value imputation."""
