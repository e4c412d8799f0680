"""Log analysis for scheduled runs, their tasks and their ephemeral compute jobs."""
