"""The dental billing warehouse expressed with the generic operators."""
