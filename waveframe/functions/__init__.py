"""Column expressions and Arrow helpers for running small NumPy kernels on array columns."""
