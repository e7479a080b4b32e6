"""Test worker-level caching across tasks."""

from __future__ import annotations

from ebbtide.llm.batches import kept_by_worker, with_memory_cleanup


def test_worker_cache_evicts_only_entries_unused_by_last_task():
    cache_misses = []
    for sources in ("aa", "a", "b", "ab", "", "b"):
        list(
            with_memory_cleanup(
                kept_by_worker(cache_misses.append, source) for source in sources
            )
        )
    assert cache_misses == ["a", "b", "a", "b"]
