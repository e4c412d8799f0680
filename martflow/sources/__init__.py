"""Data sources and storage: input tables, persisted tables and job journals."""
