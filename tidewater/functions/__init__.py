"""Column expressions.  Every function maps Columns to a Column and stays
inside whole-stage code generation (no Python evaluation)."""
