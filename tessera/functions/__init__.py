"""Column expressions shared by every job: text fields, numbers and months."""
