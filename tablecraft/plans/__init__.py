"""End-to-end batch jobs built from the operators, with one package per domain."""
