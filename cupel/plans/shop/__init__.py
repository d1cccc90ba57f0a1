"""The star schema of a shop: orders, customers and countries."""
