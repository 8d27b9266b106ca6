"""Array kernels that run inside a task on a single bounded batch of rows."""
