"""Column expressions for text cleaning, CSV type conversion, exact arithmetic, dates and display formatting."""
