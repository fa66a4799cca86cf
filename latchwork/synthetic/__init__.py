"""Deterministic synthetic users and logins for load tests."""
