"""Customer history, identity resolution, activity metrics and messages."""
