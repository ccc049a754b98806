"""Readers of the raw and landed tables, and the writers that land and publish them."""
