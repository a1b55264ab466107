"""Fitted models: effects, predictions, clusters and recommendations."""
