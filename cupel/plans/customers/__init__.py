"""The shop's customer table and the updates merged into it."""
