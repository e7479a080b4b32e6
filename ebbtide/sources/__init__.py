"""Table sources, and storage for purged tables, logs and snapshots."""
