"""Column expressions shared by the operators (time arithmetic, motion metrics)."""
