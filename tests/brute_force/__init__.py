"""Pure Python reference implementations that compute expected results row by row, independently of the library."""
