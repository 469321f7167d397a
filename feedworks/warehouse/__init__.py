"""Catalog tables for the bronze, silver and gold layers and their load metadata."""
