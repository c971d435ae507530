"""Company search and news coverage metrics over the article corpus."""
