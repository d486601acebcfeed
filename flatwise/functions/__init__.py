"""Column expressions. They all run inside the JVM and work on batch and streaming DataFrames."""
