"""Column expressions (JVM-side, inside whole-stage codegen) used by the jobs."""
