"""Tests for the ebbtide library."""
