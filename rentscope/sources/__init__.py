"""Declared schemas, format-checked readers and writers, SQL registration."""
