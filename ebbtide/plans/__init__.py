"""Purge planning: the retention policy, run settings and the resulting purge plan."""
