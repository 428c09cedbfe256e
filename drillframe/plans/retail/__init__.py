"""Retail transactions: CSV exports, sales metrics, customer segments and product categories."""
