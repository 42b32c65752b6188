"""Column expressions shared by the operators: parsing, arithmetic and text rendering."""
