"""Column expressions shared by the jobs: strict casts, recodes, CSV lines, text folding."""
