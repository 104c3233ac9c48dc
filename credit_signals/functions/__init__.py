"""Column expressions for the time, money and risk definitions shared by all operators."""
