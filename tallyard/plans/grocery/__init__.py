"""Grocery shopper analyses: demographics, visit patterns, spend and diet clusters."""
