"""Column expressions that run in the JVM and work with any grouping or window."""
