"""Network analysis of relationships between companies and between articles."""
