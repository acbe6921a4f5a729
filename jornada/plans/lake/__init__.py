"""Inventory, validation and loading of the raw files."""
