"""Daily payment file processing: weekday loads, weekend archiving, audits and collections reports."""
