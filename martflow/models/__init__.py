"""Predictive models for order volume, cancellation risk and call duration."""
