"""Table-level operators: plain DataFrame -> DataFrame functions."""
