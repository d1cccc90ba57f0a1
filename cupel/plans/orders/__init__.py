"""Pipelines for web shop orders, delivered to a landing folder as JSON Lines files."""
