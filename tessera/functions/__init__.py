"""Column expressions and small per-record helpers used inside the operators."""
