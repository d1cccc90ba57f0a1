"""Operators that turn crawled text into training data for language models.

The rest of Cupel doesn't depend on this package. See ``README.md`` in this directory for details.
"""
