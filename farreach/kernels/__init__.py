"""NumPy kernels that run inside Spark tasks. The calling operator is responsible for bounding the input size."""
