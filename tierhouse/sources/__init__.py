"""Readers for the warehouse's inputs: typed tables and raw extracts."""
