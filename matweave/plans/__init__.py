"""Collect statistics on a product before it runs, and use them to plan its execution."""
