"""Jobs over a folder of tables: load, run operators, write and return results."""
