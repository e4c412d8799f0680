"""Data ingestion: landing sources, loading partner files, merging changes and conforming."""
