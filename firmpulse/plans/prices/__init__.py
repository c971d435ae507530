"""Returns, trends, risk and completeness of the stored price history."""
