"""Replacing personal data with realistic stand-ins, in built-in expressions only."""
