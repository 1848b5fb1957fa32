"""Low-cost approximate queries: sketches, a Bloom filter membership test and an audit sample."""
