"""Column expressions shared by the jobs: text splitting, time periods and
row keys.  All are built-in Spark expressions, so they run inside
whole-stage code generation."""
