"""Primary and foreign key checks across the tables of all jobs."""
