"""Preparation of training text: filters, deduplication, tokenising, scoring and formatting of documents and chats."""
