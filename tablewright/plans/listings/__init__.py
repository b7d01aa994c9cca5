"""Transform scraped car listings from raw text into a numeric training table for price models."""
