"""Models trained on the archive to automate manual decisions and predict missing data."""
