"""Relational building blocks of the reports, as DataFrame compositions."""
