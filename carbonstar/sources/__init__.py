"""Readers of the raw inventory tables and the typed star built from them."""
