"""Readers and writers for raw CSV files, their catalog, training channels, and persisted tables and models."""
