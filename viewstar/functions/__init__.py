"""Column expressions shared by every job.  All are built-in Spark functions,
so they stay inside whole-stage code generation and need no Python worker."""
