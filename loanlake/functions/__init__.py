"""Column expressions: text cleaning, value parsing and credit-risk fields."""
