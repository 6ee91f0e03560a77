"""Reports composed from the operators, with the reference SQL they are tested against."""
