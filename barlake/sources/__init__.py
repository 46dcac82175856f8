"""Data sources and storage for bars: providers, files, lake tables and the catalog."""
