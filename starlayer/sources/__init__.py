"""Sources: raw extract tables, CSV files and delivered CSV lines."""
