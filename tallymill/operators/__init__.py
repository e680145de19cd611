"""Generic DataFrame operators with no billing logic. All remain distributed under key skew."""
