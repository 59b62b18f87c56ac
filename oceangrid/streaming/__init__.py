"""Streaming forms of jobs whose inputs keep arriving."""
