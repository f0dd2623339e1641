"""Readers and writers for landing files, JSON text, stored tables, Kafka and SQL databases."""
