"""Structured Streaming versions of the feed reports: label counts, weekday
counts, hourly arrival windows, the credit histogram, the merged membership
list and the current-applications table, all restartable from a checkpoint."""
