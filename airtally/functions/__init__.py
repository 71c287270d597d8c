"""Column expressions: parsing, arithmetic on tonnes and display formatting."""
