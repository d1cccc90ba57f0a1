"""A music catalogue, exported as CSV."""
