"""Warehouse models: three staging views, two period views and five marts."""
