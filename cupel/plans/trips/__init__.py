"""Metered taxi trips, delivered as daily CSV files."""
