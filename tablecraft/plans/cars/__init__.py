"""Scraped car listings: cleaning, color pairs and price models."""
