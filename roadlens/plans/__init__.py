"""Named reports composed from the operators, one function per report."""
