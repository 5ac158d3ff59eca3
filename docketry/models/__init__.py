"""Prediction and detection models, fitted on weighted aggregates computed in Spark."""
