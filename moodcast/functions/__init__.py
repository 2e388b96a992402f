"""Column expressions: every function maps Columns to a Column and runs inside the JVM."""
