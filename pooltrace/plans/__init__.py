"""End-to-end jobs: raw input in, published tables written, counts returned."""
