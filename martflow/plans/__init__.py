"""Reusable workloads: saved SQL queries and the staged publishing job."""
