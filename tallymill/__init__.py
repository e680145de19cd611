"""Billing, accounting and retail analytics as Spark jobs."""
