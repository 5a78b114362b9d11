"""Run history analysis: run times, shuffle traffic, failures and predictive models."""
