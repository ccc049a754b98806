"""Column expressions shared by the operators: literal decoding, id parsing and date labels."""
