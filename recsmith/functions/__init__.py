"""Column expressions shared by the operators: action ratings, title words,
date and time parsing, and the reproducible split hash."""
