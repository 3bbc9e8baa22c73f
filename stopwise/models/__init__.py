"""Travel-time models with distributed training and scoring on Spark."""
