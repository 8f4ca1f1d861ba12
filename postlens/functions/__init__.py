"""Column expressions shared by the operators: tokens, times, colours."""
