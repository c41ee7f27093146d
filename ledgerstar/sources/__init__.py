"""Extract tables, zone folders and CSV files."""
