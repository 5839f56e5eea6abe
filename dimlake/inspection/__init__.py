"""Inspect the feeds with individual transformation steps and ad hoc SQL."""
