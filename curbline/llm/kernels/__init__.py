"""NumPy kernels that the corpus operators run inside Spark tasks, on batches or groups of bounded size."""
