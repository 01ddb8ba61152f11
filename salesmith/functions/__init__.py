"""Column expressions (no DataFrame in, Column out): cleaning, dates, money, segments."""
