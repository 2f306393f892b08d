"""Training, tuning, persistence and inference for regression models."""
