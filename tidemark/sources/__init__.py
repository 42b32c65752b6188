"""Reading tables and raw lines, and writing results."""
