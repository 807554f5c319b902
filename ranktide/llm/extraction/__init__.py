"""Main content extraction and boilerplate removal for web pages."""
