"""Jobs taking (spark, data_dir), and the oracle SQL the tests check them against."""
