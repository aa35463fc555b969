"""Readers and writers for input tables, CSV deliveries, stored results and scratch space."""
