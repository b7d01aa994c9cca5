"""Prediction logs of deployed models: evaluation metrics, ranking and calibration."""
