"""Queries for the employee dataset."""
