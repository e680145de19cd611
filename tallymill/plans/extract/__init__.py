"""Transformations applied when extracting billing data into the warehouse."""
