"""Column expressions: time parsing and text cleaning."""
