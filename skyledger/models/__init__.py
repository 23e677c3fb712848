"""Models fitted on the stored data: calibration, forecasts, clusters and fault scores."""
