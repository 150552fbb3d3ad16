"""Readers: input tables, landed CSV lines and stored JSON payloads."""
