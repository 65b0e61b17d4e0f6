"""Metropolitan economies: GDP tables extracted from stored web pages."""
