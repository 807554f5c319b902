"""Token counting, sequence packing and token id storage."""
