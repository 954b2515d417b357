"""Training, storage and scoring for the fraud classifier and the anomaly detector."""
