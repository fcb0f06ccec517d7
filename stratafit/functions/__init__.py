"""Column expressions: vector math, strict number parsing, seeded random values and block ranges."""
