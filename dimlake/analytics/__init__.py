"""Listening reports over facts, dimensions or staged events, either stored or built on demand."""
