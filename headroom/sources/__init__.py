"""Reading, decoding, storing and publishing data."""
