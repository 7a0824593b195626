"""Column expressions shared by the operators: speeds, labels, conditional counts and safe ratios."""
