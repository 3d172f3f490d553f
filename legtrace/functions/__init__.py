"""Column expressions shared by every stage: text cleaning, numbers, times, labels."""
