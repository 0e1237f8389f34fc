"""Jobs: chains of operators from landed tables to stored results."""
