"""Column expressions shared by the loads, the models and the analyses."""
