"""Machine learning jobs. Feature engineering, training and inference all run on Spark."""
