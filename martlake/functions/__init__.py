"""Column expressions shared by every job: domains, exact ratios, draws, dates."""
