"""Pipelines for a wholesaler's invoice lines, delivered as manually maintained CSV files."""
