"""Column expressions shared by the jobs. Every function returns a Column and stays JVM-side."""
