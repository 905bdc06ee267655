"""Column expressions and math helpers shared by the operators."""
