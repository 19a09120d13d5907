"""Data sources and storage: the API, landing files, stored tables and the warehouse."""
