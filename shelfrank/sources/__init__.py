"""Reading raw files and tables, and storing results."""
