"""Column expressions shared by the jobs: parsing, tokenizing and grid geometry."""
