"""Business jobs built from the operators: each has a DataFrame-level function and a
``run_<name>(spark, base)`` form that reads the tables from a folder."""
