"""Reading and writing tables: tick and bar stores, archives, databases, exports."""
