"""Column expressions shared by the queries. All run inside the JVM."""
