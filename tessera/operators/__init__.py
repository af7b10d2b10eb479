"""Relational building blocks: ``DataFrame -> DataFrame`` functions that compose with ``.transform``."""
