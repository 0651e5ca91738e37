"""Readers for the raw feeds and reference lookups, with contract checks and type conforming."""
