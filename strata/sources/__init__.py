"""Readers for landed JSON lines and append-only change feeds."""
