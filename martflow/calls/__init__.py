"""Saved-query call log analysis: requests, responses, failures and their impact on the marts."""
