"""Retail orders: sales, profit, returns, uploads and the dashboard."""
