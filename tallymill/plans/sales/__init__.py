"""Usage, revenue and payment request models for the sales team."""
