"""Preparation of training text: language and quality models, near duplicates, contamination, packing, sharding."""
