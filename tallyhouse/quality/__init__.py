"""Declarative data quality rules, rule evaluation, quarantine tables, and base table integrity reports."""
