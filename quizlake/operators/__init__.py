"""DataFrame -> DataFrame building blocks. They do no I/O and collect nothing."""
