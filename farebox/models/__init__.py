"""Models trained and served with Spark."""
