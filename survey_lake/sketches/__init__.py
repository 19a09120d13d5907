"""Approximate queries using mergeable sketches, for cases where an exact result needs too costly a shuffle."""
