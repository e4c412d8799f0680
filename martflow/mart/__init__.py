"""The orders mart: definition, incremental refresh, publishing and reporting."""
