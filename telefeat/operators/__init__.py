"""Generic DataFrame operators, parameterised by key and column names."""
