"""Data sources: folders and archives of CSV files, and their catalog."""
