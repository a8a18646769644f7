"""Load user directory responses into the user and company tables and aggregate them into indicators."""
