"""Data I/O: schemas, input tables, JSON payloads, CSV files and job workspaces."""
