"""Validate and convert XML or CSV well logs, and load them into tables."""
