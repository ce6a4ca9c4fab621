"""Column expressions shared by all trawler jobs."""
