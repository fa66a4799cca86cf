"""Enrichment joins across users, logins, departments and country risk."""
