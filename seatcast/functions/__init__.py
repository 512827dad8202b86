"""Column expressions: arithmetic, dates, arrays and window helpers."""
