"""Column expressions for file names, cells, tile keys and elevations. All run in the JVM."""
