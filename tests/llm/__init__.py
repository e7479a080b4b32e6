"""Tests for the corpus operators. All test text is synthetic."""
