"""Analyses of how a company's stock price moves around its news coverage."""
