"""DataFrame operators: marks, change capture and paging, loads, schema conformance,
the order-line fact, audits and key-range planning."""
