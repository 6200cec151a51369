"""Column expressions shared by the jobs. All are Spark built-ins, so they stay
inside whole-stage code generation."""
