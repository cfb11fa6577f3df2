"""Column expressions: date parsing, text cleaning, calendar fields."""
