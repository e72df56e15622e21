"""Fitted models and model bundles. All models score batch and streaming data without a shuffle."""
