"""Pipelines for weather API responses and the messages derived from them."""
