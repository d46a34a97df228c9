"""Prices, totals and reports for the regular and VIP order feeds."""
