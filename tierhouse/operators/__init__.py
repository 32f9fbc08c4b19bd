"""DataFrame operators: ``DataFrame -> DataFrame`` building blocks."""
