"""Column expressions shared by batch and streaming jobs (all JVM-side)."""
