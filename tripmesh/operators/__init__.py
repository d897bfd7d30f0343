"""DataFrame-to-DataFrame operators. Reading inputs and writing outputs is left to the caller."""
