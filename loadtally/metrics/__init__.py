"""Counters and gauges computed from task events, and the registry that stores them."""
