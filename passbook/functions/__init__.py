"""Column expressions: money, time, key hashes and the wire format."""
