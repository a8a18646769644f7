"""Find, explain and repair differences between the local credit applications table and its cloud replica."""
