"""General DataFrame operators, independent of the catalogue's columns."""
