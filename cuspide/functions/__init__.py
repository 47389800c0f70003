"""Column expressions: cleaning, money, age, tooth location and calendar."""
