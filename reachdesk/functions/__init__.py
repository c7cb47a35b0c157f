"""Column expressions shared by the operators (text, call classes, dates, accounts)."""
