"""Column expressions shared by the whole library. All of them run inside the JVM."""
