"""Fitted feature encoders, fraud models and anomaly models, each of which can be saved and reloaded."""
