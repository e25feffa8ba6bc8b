"""NumPy kernels that process one bounded batch of rows within a single task."""
