"""Domain-independent DataFrame operators, parameterized by column name."""
