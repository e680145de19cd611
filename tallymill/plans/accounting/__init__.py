"""Accounting models for balances and balance movements."""
