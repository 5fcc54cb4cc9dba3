"""Readers and writers for archives, CSV files, JSON dumps and stored tables."""
