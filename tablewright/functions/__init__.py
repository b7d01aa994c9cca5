"""Column expressions composed of built-in Spark functions and evaluated entirely in the JVM."""
