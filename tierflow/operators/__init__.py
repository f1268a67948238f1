"""Table operators: ``DataFrame -> DataFrame`` functions with no I/O of their own."""
