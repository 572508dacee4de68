"""Delay prediction: features, training, evaluation and forecasts."""
