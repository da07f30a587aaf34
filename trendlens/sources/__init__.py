"""I/O for input tables, the inbox, the store, JSON directories and scratch space."""
