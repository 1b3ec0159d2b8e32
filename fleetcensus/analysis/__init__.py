"""Exact reports: fleet breakdowns, trends, data quality and business rule maintenance."""
