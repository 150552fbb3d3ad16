"""Embedding documents, exact nearest-neighbour search and grounded prompts."""
