"""Column expressions shared by the operators: strict JSON parsing, verdicts, typed field access."""
