"""Models trained on the refined tables.

Training saves a model as Parquet tables in a folder, and scoring loads it from that folder alone.
Per-artist, per-route and per-customer parameters stay in tables and are applied with joins.
"""
