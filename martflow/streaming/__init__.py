"""Materialized results maintained incrementally by Structured Streaming.

Unless a lateness horizon is configured, jobs never drop late-arriving rows, and results are
independent of row order and micro-batch boundaries.
"""
