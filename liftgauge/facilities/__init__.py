"""Clean a hospital register into two related tables and build star-rating scorecards."""
