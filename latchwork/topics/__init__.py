"""Raw topic processing: reading, decoding, publishing, migrating and profiling messages."""
